"""Right-to-be-forgotten request source.

Requests carry the taxi id exactly as submitted (free text). A request counts
only when its text, with surrounding blanks removed, is an optional sign and
ASCII digits within int range; every other request is quarantined with a reason
instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.columns import id_rejection_reason, parse_int_id
from tripwright.sources.csv import is_csv, read_csv_text


def read_erasure_requests(spark: SparkSession, path: str) -> DataFrame:
    """Raw requests: ``request_id``, ``taxi_id`` (text) and ``requested_at``.

    ``path`` holds Parquet or, if it ends in ``.csv``, header CSV. A CSV file with a
    single column is a plain list of taxi ids, whatever its header says; otherwise
    columns are found by name, and a missing number or time is NULL. Ids stay text,
    so those that can't be read are reported instead of becoming NULL.
    """
    if is_csv(path):
        rows = read_csv_text(spark, path)
        if len(rows.columns) == 1:
            rows = rows.toDF("taxi_id")
        given = {c.lower() for c in rows.columns}
        return rows.select(
            (F.expr("try_cast(request_id AS bigint)") if "request_id" in given else F.lit(None).cast("long")).alias("request_id"),
            "taxi_id",
            (
                F.expr("try_cast(requested_at AS timestamp_ntz)") if "requested_at" in given else F.lit(None).cast("timestamp_ntz")
            ).alias("requested_at"),
        )
    return spark.read.parquet(path)


def parse_erasure_requests(requests: DataFrame) -> DataFrame:
    """One row per request with ``taxi_id`` parsed to int, NULL when unreadable."""
    return requests.select("request_id", parse_int_id("taxi_id").alias("taxi_id"))


def erasure_ids(requests: DataFrame) -> DataFrame:
    """Distinct valid taxi ids to erase, one ``taxi_id int`` column.

    Request time does not matter; repeated requests collapse to one id.
    """
    return (
        requests.select(parse_int_id("taxi_id").alias("taxi_id"))
        .where(F.col("taxi_id").isNotNull())
        .distinct()
    )


def erasure_id_keys(requests: DataFrame) -> DataFrame:
    """Valid taxi ids of the requests, repeats kept: the build side of an erasure join.

    An anti or semi join gives the same rows whether a key repeats on its build
    side or not, so skipping the distinct saves a shuffle.
    """
    return requests.select(parse_int_id("taxi_id").alias("taxi_id")).where(F.col("taxi_id").isNotNull())


def rejected_erasure_requests(requests: DataFrame) -> DataFrame:
    """Requests whose taxi id cannot be read, with the raw text and a reason."""
    return (
        requests.select(
            "request_id",
            "taxi_id",
            "requested_at",
            id_rejection_reason("taxi_id").alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
