"""Shared folders for job output, checkpoints and stream state.

Jobs that write tables, reports or stream checkpoints put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), which every
executor can reach and which survives the loss of any one machine. A local
session without that setting gets a fresh private folder instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a new folder
    is made once per session and registered as the checkpoint folder. On a
    cluster the setting is required, because a machine-local folder would not
    be visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    key = id(sc)
    if key in _LOCAL_FALLBACK:
        return _LOCAL_FALLBACK[key]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables, checkpoints or "
            "stream state need a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="tripwright-")
    sc.setCheckpointDir(folder + "/checkpoints")
    _LOCAL_FALLBACK[key] = folder
    return folder


def new_job_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared root for one job run."""
    return f"{shared_root(spark)}/tripwright/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = shared_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root + "/checkpoints")
