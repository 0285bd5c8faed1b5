"""Row filters of the trip cleaning steps.

Each filter compares a bare input column with a literal, so Catalyst pushes it
into the Parquet scan (it shows up under ``PushedFilters``) and row groups that
cannot match are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.columns import as_wall_clock, wall_clock

# The report period: pickups from the first instant to the second, both included.
REPORT_START = "2015-01-15 00:00:00"
REPORT_END = "2015-02-15 00:00:00"

# Trips longer than this many miles are treated as meter errors.
DISTANCE_CAP = 65

GEO_LABELS = ["pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough"]


def filter_time_range(
    trips: DataFrame,
    start: str = REPORT_START,
    end: str = REPORT_END,
    column: str = "tpep_pickup_datetime",
) -> DataFrame:
    """Keep trips with ``start <= pickup <= end`` as wall-clock time.

    Both bounds are instants, so a pickup exactly on ``end`` is kept and one a
    second later is not. NULL pickups are dropped. String columns are parsed to
    timestamps first, so they are compared as time rather than text.
    """
    ts = F.col(column)
    if dict(trips.dtypes).get(column) == "string":
        ts = as_wall_clock(column)
    return trips.where(ts.between(wall_clock(start), wall_clock(end)))


def filter_positive_distance(trips: DataFrame, column: str = "trip_distance") -> DataFrame:
    """Keep trips with distance > 0. NULL, zero and negative fail; NaN passes,
    since Spark orders NaN above every number."""
    return trips.where(F.col(column) > 0)


def filter_distance_cap(
    trips: DataFrame, cap: float = DISTANCE_CAP, column: str = "trip_distance"
) -> DataFrame:
    """Keep trips with distance <= cap, judged on the raw distance. NULL and NaN fail."""
    return trips.where(F.col(column) <= cap)


def distance_outliers(
    trips: DataFrame, cap: float = DISTANCE_CAP, column: str = "trip_distance"
) -> DataFrame:
    """The complement of the cap over non-NULL distances: above ``cap`` or NaN."""
    return trips.where((F.col(column) > cap) | F.isnan(column))


def filter_fully_geocoded(trips: DataFrame, labels: list[str] = GEO_LABELS) -> DataFrame:
    """Keep trips whose zone and borough are non-NULL at both ends.

    After the left joins of geocoding, Catalyst turns them into inner joins
    because of these not-NULL conditions. Empty strings are labels and stay.
    """
    cond = F.lit(True)
    for name in labels:
        cond = cond & F.col(name).isNotNull()
    return trips.where(cond)
