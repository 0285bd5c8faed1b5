"""Reading document tables and writing intermediate ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripwright.sources.storage import new_job_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, a single file or a folder of parts."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared job folder and read back.

    Later steps then neither repeat the work nor depend on any one executor, and
    all of them see the same rows.
    """
    spark = df.sparkSession
    path = f"{new_job_folder(spark, name)}/{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
