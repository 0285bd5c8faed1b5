"""How long a trip will take, from what is known when it starts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.operators.medians import LayeredMedians, distance_step

#: Longer distances are meter faults in a city; they tell nothing about the time.
LONGEST_MILES = 65.0
#: The estimate if there is no earlier trip at all.
DEFAULT_MINUTES = 10.0


def minutes_between(start: str | Column, stop: str | Column) -> Column:
    """Minutes from one wall-clock time to another, to the microsecond."""
    return F.timestamp_diff("MICROSECOND", F.col(start) if isinstance(start, str) else start, F.col(stop) if isinstance(stop, str) else stop) / 6e7


def _with_known_at_start(trips: DataFrame) -> DataFrame:
    """``trips`` with the planned distance in steps that widen with it, the kind of day and the hour."""
    pickup = F.col("tpep_pickup_datetime")
    return trips.withColumns(
        {
            "_step": distance_step(LONGEST_MILES),
            "_weekend": F.weekday(pickup) >= 5,
            "_hour": F.hour(pickup),
        }
    )


def estimate_minutes(trips: DataFrame, cutoff: str) -> DataFrame:
    """Every trip that starts at or after ``cutoff`` with its ``actual_minutes`` and ``estimated_minutes``.

    Learns the median time by distance, then by kind of day and hour too, from the
    trips that ended before ``cutoff``. The estimate rests on pickup time and
    distance only; trips with an unusable distance get that of others like them.
    """
    limit = F.lit(cutoff).cast("timestamp_ntz")
    rows = _with_known_at_start(trips.withColumn("actual_minutes", minutes_between("tpep_pickup_datetime", "tpep_dropoff_datetime")))
    earlier = rows.where(F.col("tpep_dropoff_datetime") < limit)
    medians = LayeredMedians(earlier, F.col("actual_minutes"), [["_step"], ["_weekend", "_hour"]], DEFAULT_MINUTES)
    later = rows.where(F.col("tpep_pickup_datetime") >= limit)
    return medians.estimate(later, "estimated_minutes").drop("_step", "_weekend", "_hour")
