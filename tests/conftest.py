"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets (and the
small ``odd`` set with nulls and repeats) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("trip_records", "erasure_requests", "zone_cells", "erasure_log")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tripwright-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tripwright-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _cell(x):
    if isinstance(x, float):
        if math.isnan(x):
            return ("nan",)
        return ("f", x)
    return ("v", x)


def same_rows(got, expected, rel: float = 1e-9) -> bool:
    """Multiset equality of row tuples; floats compared with a relative tolerance."""
    if len(got) != len(expected):
        return False

    def exact_key(row):
        return tuple(("f",) if isinstance(x, float) and not math.isnan(x) else _cell(x) for x in row)

    groups_a, groups_b = {}, {}
    for row in got:
        groups_a.setdefault(exact_key(row), []).append(row)
    for row in expected:
        groups_b.setdefault(exact_key(row), []).append(row)
    if Counter({k: len(v) for k, v in groups_a.items()}) != Counter({k: len(v) for k, v in groups_b.items()}):
        return False
    for key, rows_a in groups_a.items():
        rows_b = groups_b[key]
        float_idx = [i for i, c in enumerate(key) if c == ("f",)]
        if not float_idx:
            continue

        def order(r, idx=tuple(float_idx)):
            return tuple(r[i] for i in idx)

        for a, b in zip(sorted(rows_a, key=order), sorted(rows_b, key=order)):
            for i in float_idx:
                if not math.isclose(a[i], b[i], rel_tol=rel, abs_tol=1e-9):
                    return False
    return True
