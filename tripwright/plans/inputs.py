"""Queries that read and validate the three inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators.quality import zone_lookup_problems
from tripwright.sources.erasure import (
    erasure_ids,
    parse_erasure_requests,
    read_erasure_requests,
    rejected_erasure_requests,
)
from tripwright.sources.files import TripInputs
from tripwright.sources.storage import new_job_folder
from tripwright.sources.trips import read_trips
from tripwright.sources.zones import read_zone_cells, zone_lookup
from tripwright.plans.sql_base import ERASURE_IDS_CTE, with_ctes

SCAN_TRIPS_SQL = "SELECT * FROM trip_records"


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records with their schema checked before any work."""
    return read_trips(spark, TripInputs.in_folder(data_dir).trips)


SCAN_ERASURE_LIST_SQL = with_ctes(ERASURE_IDS_CTE, "SELECT request_id, taxi_id FROM erasure_parsed")


def scan_erasure_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erasure requests with the submitted taxi id parsed to int (NULL when unreadable)."""
    return parse_erasure_requests(
        read_erasure_requests(spark, TripInputs.in_folder(data_dir).erasure_requests)
    )


SCAN_ZONE_LOOKUP_SQL = """
SELECT zone, borough, lower(hex(h3_index)) AS h3_index_hex FROM zone_cells
"""


def scan_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup keyed by the lower-case hex cell text trips carry."""
    return zone_lookup(read_zone_cells(spark, TripInputs.in_folder(data_dir).zone_cells))


def quarantine_erasure_requests(
    requests: DataFrame, quarantine_path: str
) -> DataFrame:
    """Write unreadable requests, with a reason, to ``quarantine_path`` and
    return the distinct valid ids, so no request is dropped silently."""
    rejected_erasure_requests(requests).write.mode("overwrite").parquet(quarantine_path)
    return erasure_ids(requests)


ERASURE_REQUEST_VALIDATION_SQL = with_ctes(ERASURE_IDS_CTE, """
SELECT request_id, raw_id AS taxi_id, requested_at,
       CASE WHEN id_text IS NULL OR id_text = '' THEN 'missing'
            WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN 'out_of_range'
            ELSE 'malformed' END AS reason
FROM erasure_parsed
WHERE taxi_id IS NULL
""")


def erasure_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined erasure requests: those whose taxi id cannot be read."""
    requests = read_erasure_requests(spark, TripInputs.in_folder(data_dir).erasure_requests)
    folder = new_job_folder(spark, "erasure_quarantine")
    quarantine_erasure_requests(requests, folder)
    return spark.read.parquet(folder)


ZONE_LOOKUP_VALIDATION_SQL = """
WITH c AS (
    SELECT h3_index, zone, borough,
           count(*) OVER (PARTITION BY h3_index) AS n,
           count(DISTINCT (zone, borough)) OVER (PARTITION BY h3_index) AS v
    FROM zone_cells
)
SELECT h3_index, zone, borough,
       CASE WHEN h3_index IS NULL THEN 'null_cell'
            WHEN v > 1 THEN 'conflicting_cell'
            WHEN n > 1 THEN 'duplicate_cell'
            WHEN zone IS NULL OR borough IS NULL THEN 'null_label' END AS problem
FROM c
WHERE h3_index IS NULL OR n > 1 OR zone IS NULL OR borough IS NULL
"""


def zone_lookup_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup rows with a missing cell, missing labels or a repeated cell."""
    return zone_lookup_problems(read_zone_cells(spark, TripInputs.in_folder(data_dir).zone_cells))
