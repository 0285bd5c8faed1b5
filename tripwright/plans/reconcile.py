"""Reconciliation queries over the trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators.reconcile import table_diff as _table_diff
from tripwright.operators.reconcile import tables_equal
from tripwright.plans.pipeline import load
from tripwright.plans.tables import erase_trips_table


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw trip table with the erased trip table: the rows that
    only the raw table has, which are exactly the trips of erased taxis."""
    trips = load(spark, data_dir).trips
    return _table_diff(trips, erase_trips_table(spark, data_dir))


def table_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two comparisons of the trip table: with itself reordered (rows shuffled,
    columns reversed) and with its distinct rows, found among the reordered ones so
    that the table is shuffled once."""
    trips = load(spark, data_dir).trips
    reordered = trips.select(*reversed(trips.columns)).repartition("tpep_pickup_datetime", "taxi_id")
    same = tables_equal(trips, reordered).select(F.lit("reordered").alias("case"), "equal")
    deduplicated = tables_equal(trips, reordered.distinct()).select(
        F.lit("deduplicated").alias("case"), "equal"
    )
    return same.unionByName(deduplicated)


TABLE_DIFF_SQL = """
WITH ids AS (
    SELECT DISTINCT TRY_CAST(trim(taxi_id, ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) AS taxi_id
    FROM erasure_requests
    WHERE regexp_full_match(trim(taxi_id, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
)
SELECT 'left' AS side, t.* FROM trip_records t WHERE t.taxi_id IN (SELECT taxi_id FROM ids)
"""
