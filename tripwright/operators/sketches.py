"""Approximate aggregates: quantiles, distinct counts and heavy routes.

All of them are mergeable sketches evaluated by Spark's partial aggregation, so
each group is summarised on every input partition and only the small sketches
are shuffled; no group's raw rows are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.columns import distance_bin

# percentile_approx accuracy: the rank error is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000

# log2 of the number of HLL buckets: relative standard error about 1.04 / sqrt(2**14) = 0.8%.
# Below a few thousand values the sketch keeps exact hash lists, so small counts are exact.
HLL_LG_BUCKETS = 14


def approx_median_by(df: DataFrame, by: str, value: str, label: str) -> DataFrame:
    """Exact row count and approximate median of ``value`` per ``by``."""
    return df.groupBy(F.col(by).alias(label)).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx(value, 0.5, QUANTILE_ACCURACY).alias("median_fare"),
    )


def approx_fare_quantiles_by_distance(
    trips: DataFrame, quantiles: tuple[float, float, float] = (0.1, 0.5, 0.9)
) -> DataFrame:
    """Exact trip count and approximate fare quantiles per whole-mile bin."""
    qs = F.percentile_approx("fare_amount", F.array(*[F.lit(q) for q in quantiles]), QUANTILE_ACCURACY)
    grouped = trips.groupBy(distance_bin().alias("trip_distance")).agg(
        F.count(F.lit(1)).alias("number_of_trips"), qs.alias("_q")
    )
    names = [f"fare_p{int(round(q * 100)):02d}" for q in quantiles]
    return grouped.select(
        "trip_distance", "number_of_trips", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def approx_distinct_by(df: DataFrame, by: str, value: str, label: str) -> DataFrame:
    """Exact row count and HLL estimate of distinct non-NULL ``value`` per ``by``."""
    return df.groupBy(F.col(by).alias(label)).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_BUCKETS)), F.lit(0)
        ).cast("long").alias("taxis"),
    )


def top_routes(working_set: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most travelled (pickup zone, dropoff zone) routes with their trips.

    Route keys are pairs of zones of the fixed lookup, so per-route counting is
    one pass with map-side partial counts and a shuffle of at most one row per
    route and partition. The counts are exact, which meets any error bound an
    approximate counter would promise. The top-k is taken per partition and
    merged, without a global sort.
    """
    counts = working_set.groupBy("pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("estimated_trips")
    )
    return counts.orderBy(F.desc("estimated_trips"), "pickup_zone", "dropoff_zone").limit(k)
