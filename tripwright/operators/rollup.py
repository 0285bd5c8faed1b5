"""The reports by place and hour, rolled up from counts and sums.

They take rows with ``trips``, the sums ``fare_sum`` and ``distance_sum`` and the number
of values in each (``fare_n``, ``distance_n``), grouped at least as finely as the
report (see ``operators.summary``). Every report is exact, however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _trips():
    return F.sum("trips").cast("long")


def _mean(total: str, n: str):
    return F.try_divide(F.sum(total), F.sum(n).cast("double"))


def pickups_by(counts: DataFrame, by: str, label: str = "zone") -> DataFrame:
    """Pickups per pickup zone or borough."""
    return counts.groupBy(F.col(by).alias(label)).agg(_trips().alias("number_of_pickups"))


def dropoff_stats(counts: DataFrame, by: str, label: str, with_count: bool) -> DataFrame:
    """Mean fare and distance per dropoff zone or borough, optionally with a count."""
    aggs = [
        _mean("fare_sum", "fare_n").alias("average_total_fare"),
        _mean("distance_sum", "distance_n").alias("average_trip_distance"),
    ]
    if with_count:
        aggs.insert(0, _trips().alias("number_of_dropoffs"))
    return counts.groupBy(F.col(by).alias(label)).agg(*aggs)


def top_destinations(counts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent dropoff zones per pickup zone, ranked without ties."""
    routes = counts.groupBy("pickup_zone", "dropoff_zone").agg(_trips().alias("number_of_dropoffs"))
    w = Window.partitionBy("pickup_zone").orderBy(F.desc("number_of_dropoffs"), F.asc("dropoff_zone"))
    return routes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def trips_per_hour(counts: DataFrame) -> DataFrame:
    """Average trips per hour of day over the calendar-day span of the counts."""
    hourly = counts.groupBy("hour_of_day").agg(
        _trips().alias("_trips"), F.min("pickup_date").alias("_first"), F.max("pickup_date").alias("_last")
    )
    # At most 24 hourly rows reach this window.
    everything = Window.partitionBy()
    span = F.datediff(F.max("_last").over(everything), F.min("_first").over(everything)) + 1
    return hourly.select("hour_of_day", (F.col("_trips") / span).alias("average_trips"))
