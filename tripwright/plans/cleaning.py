"""Queries of the cleaning steps, each over the raw inputs in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.functions.columns import distance_bin as bin_of
from tripwright.functions.columns import hour_of_day as hour_text
from tripwright.operators import filters as FL
from tripwright.operators.erasure import erase_taxis
from tripwright.operators.geocode import geocode, geocode_trips as _geocode_trips
from tripwright.plans.pipeline import CleaningRules, clean_trips as _clean_trips
from tripwright.plans.pipeline import load, working_set as _working_set
from tripwright.plans.sql_base import CLEAN_TRIPS_CTE, ERASURE_IDS_CTE, WORKING_SET_CTE, with_ctes
from tripwright.sources.erasure import erasure_id_keys
from tripwright.sources.zones import zone_lookup

FILTER_TIME_RANGE_SQL = """
SELECT * FROM trip_records
WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2015-01-15 00:00:00' AND TIMESTAMP '2015-02-15 00:00:00'
"""


def filter_time_range(
    spark: SparkSession,
    data_dir: str,
    start: str = FL.REPORT_START,
    end: str = FL.REPORT_END,
) -> DataFrame:
    """Trip records with a pickup between ``start`` and ``end``, both included."""
    return FL.filter_time_range(load(spark, data_dir).trips, start, end)


FILTER_POSITIVE_DISTANCE_SQL = "SELECT * FROM trip_records WHERE trip_distance > 0"


def filter_positive_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records with a distance above zero (NaN included)."""
    return FL.filter_positive_distance(load(spark, data_dir).trips)


FILTER_DISTANCE_CAP_SQL = "SELECT * FROM trip_records WHERE trip_distance <= 65"


def filter_distance_cap(spark: SparkSession, data_dir: str, cap: float = FL.DISTANCE_CAP) -> DataFrame:
    """Trip records no longer than ``cap`` miles."""
    return FL.filter_distance_cap(load(spark, data_dir).trips, cap)


_LOOKUP_CTE = """
lookup AS (
    SELECT lower(hex(h3_index)) AS cell, zone, borough FROM zone_cells WHERE h3_index IS NOT NULL
)"""

GEOCODE_PICKUP_SQL = with_ctes(_LOOKUP_CTE, """
SELECT t.*, p.zone AS pickup_zone, p.borough AS pickup_borough
FROM trip_records t LEFT JOIN lookup p ON t.pickup_h3_index = p.cell
""")


def geocode_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trip records with the zone and borough of their pickup cell."""
    frames = load(spark, data_dir)
    return geocode(frames.trips, zone_lookup(frames.zone_cells), "pickup")


GEOCODE_DROPOFF_SQL = with_ctes(_LOOKUP_CTE, """
SELECT t.*, d.zone AS dropoff_zone, d.borough AS dropoff_borough
FROM trip_records t LEFT JOIN lookup d ON t.dropoff_h3_index = d.cell
""")


def geocode_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trip records with the zone and borough of their dropoff cell."""
    frames = load(spark, data_dir)
    return geocode(frames.trips, zone_lookup(frames.zone_cells), "dropoff")


GEOCODE_TRIPS_SQL = with_ctes(_LOOKUP_CTE, """
SELECT t.*, p.zone AS pickup_zone, p.borough AS pickup_borough,
       d.zone AS dropoff_zone, d.borough AS dropoff_borough
FROM trip_records t
LEFT JOIN lookup p ON t.pickup_h3_index = p.cell
LEFT JOIN lookup d ON t.dropoff_h3_index = d.cell
""")


def geocode_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trip records labelled at both ends; unmatched ends have NULL labels."""
    frames = load(spark, data_dir)
    return _geocode_trips(frames.trips, zone_lookup(frames.zone_cells))


FILTER_FULLY_GEOCODED_SQL = "SELECT * FROM (" + GEOCODE_TRIPS_SQL + """) g
WHERE pickup_zone IS NOT NULL AND pickup_borough IS NOT NULL
  AND dropoff_zone IS NOT NULL AND dropoff_borough IS NOT NULL"""


def filter_fully_geocoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocoded trip records labelled with zone and borough at both ends."""
    return FL.filter_fully_geocoded(geocode_trips(spark, data_dir))


CLEAN_TRIPS_SQL = with_ctes(CLEAN_TRIPS_CTE, "SELECT * FROM clean")


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips in the report period with a positive distance, erased taxis removed."""
    frames = load(spark, data_dir)
    return _clean_trips(frames.trips, frames.erasure_requests)


WORKING_SET_SQL = with_ctes(WORKING_SET_CTE, """
SELECT pickup_zone, pickup_borough, dropoff_zone, fare_amount, trip_distance,
       dropoff_borough, tpep_pickup_datetime
FROM ws
""")


def working_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips within the cap, labelled at both ends, fully labelled only."""
    frames = load(spark, data_dir)
    clean = _clean_trips(frames.trips, frames.erasure_requests)
    return _working_set(clean, frames.zone_cells)


DISTANCE_OUTLIERS_SQL = with_ctes(CLEAN_TRIPS_CTE, """
SELECT * FROM clean WHERE trip_distance > 65 OR isnan(trip_distance)
""")


def distance_outliers(spark: SparkSession, data_dir: str, cap: float = FL.DISTANCE_CAP) -> DataFrame:
    """Clean trips that the distance cap removes (above the cap or NaN)."""
    return FL.distance_outliers(clean_trips(spark, data_dir), cap)


def capped_clean_trips(spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Clean trips within the distance cap, before geocoding."""
    frames = load(spark, data_dir)
    return FL.filter_distance_cap(_clean_trips(frames.trips, frames.erasure_requests, rules), rules.cap)


ERASE_LISTED_IDS_SQL = with_ctes(ERASURE_IDS_CTE, """
SELECT * FROM trip_records t WHERE NOT EXISTS (SELECT 1 FROM erasure_ids e WHERE e.taxi_id = t.taxi_id)
""")


def erase_listed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole trip table minus every trip of a taxi with a valid erasure
    request, as a lazy anti join (nothing written)."""
    frames = load(spark, data_dir)
    return erase_taxis(frames.trips, erasure_id_keys(frames.erasure_requests), size_bound=frames.erasure_requests)


DISTANCE_BIN_SQL = with_ctes(CLEAN_TRIPS_CTE, """
SELECT trip_distance, TRY_CAST(round(trip_distance) AS INTEGER) AS distance_bin FROM clean
""")


def distance_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean trip's distance and its whole-mile bin (halves away from zero;
    NaN and out-of-range distances give NULL)."""
    clean = clean_trips(spark, data_dir)
    return clean.select("trip_distance", bin_of("trip_distance").alias("distance_bin"))


HOUR_OF_DAY_SQL = with_ctes(WORKING_SET_CTE, """
SELECT tpep_pickup_datetime, strftime(tpep_pickup_datetime, '%H') AS hour_of_day FROM ws
""")


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each working-set pickup time and its two-digit wall-clock hour."""
    return working_set(spark, data_dir).select("tpep_pickup_datetime", hour_text().alias("hour_of_day"))
