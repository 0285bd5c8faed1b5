"""How the fleet is used: the time each taxi's meter runs, the gaps between and the way driven empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.functions.columns import micros_of_day
from tripwright.operators.durations import estimate_minutes, minutes_between
from tripwright.operators.joins import broadcast_if_bounded
from tripwright.plans.pipeline import CleaningRules, clean_trips, clean_trips_in, load
from tripwright.plans.sql_base import CLEAN_TRIPS_CTE, with_ctes
from tripwright.sources.zones import zone_lookup

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3.6e9


def utilisation(clean: DataFrame) -> DataFrame:
    """Per taxi and date: hours with the meter running, and the idle gaps between.

    Trips without a taxi or with a dropoff that isn't after the pickup don't count.
    A trip over midnight is cut there. Time that several trips cover counts once, so
    repeated rows change nothing, and time before the first or after the last trip
    of a date isn't idle.
    """
    start, stop = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    parts = (
        clean.where(F.col("taxi_id").isNotNull() & (stop > start))
        .select("taxi_id", start, stop, F.explode(F.sequence(F.to_date(start), F.to_date(stop))).alias("day"))
        .select(
            "taxi_id",
            "day",
            F.when(F.to_date(start) == F.col("day"), micros_of_day(start)).otherwise(0).alias("_from"),
            F.when(F.to_date(stop) == F.col("day"), micros_of_day(stop)).otherwise(DAY_MICROS).alias("_to"),
        )
        .where(F.col("_to") > F.col("_from"))
        .groupBy("taxi_id", "day", "_from")
        .agg(F.max("_to").alias("_to"))
    )
    before = Window.partitionBy("taxi_id", "day").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.greatest(F.col("_from") - F.col("_seen"), F.lit(0))
    new = F.greatest(F.col("_to") - F.greatest("_from", "_seen"), F.lit(0))
    return (
        parts.withColumn("_seen", F.max("_to").over(before))
        .groupBy("taxi_id", "day")
        .agg(
            (F.sum(new) / HOUR_MICROS).alias("meter_hours"),
            F.count_if(F.col("_from") > F.col("_seen")).alias("idle_gaps"),
            (F.sum(F.when(F.col("_seen").isNull(), 0).otherwise(gap)) / HOUR_MICROS).alias("idle_hours"),
        )
    )


TAXI_UTILISATION_SQL = with_ctes(CLEAN_TRIPS_CTE, """
trips AS (
    SELECT taxi_id, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM clean
    WHERE taxi_id IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime
),
dated AS (
    SELECT *, unnest(generate_series(CAST(CAST(a AS DATE) AS TIMESTAMP), b, INTERVAL 1 DAY)) AS midnight FROM trips
),
parts AS (
    SELECT taxi_id, CAST(midnight AS DATE) AS day, epoch_us(greatest(a, midnight)) AS a,
           epoch_us(least(b, midnight + INTERVAL 1 DAY)) AS b
    FROM dated WHERE b > midnight
),
marked AS (
    SELECT *, max(b) OVER (PARTITION BY taxi_id, day ORDER BY a, b
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM parts
),
stretches AS (
    SELECT taxi_id, day, min(a) AS a, max(b) AS b
    FROM (SELECT *, count(*) FILTER (WHERE seen IS NULL OR a > seen) OVER (PARTITION BY taxi_id, day ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS n
          FROM marked)
    GROUP BY taxi_id, day, n
)""", """
SELECT taxi_id, day, sum(b - a) / 3.6e9 AS meter_hours, count(*) - 1 AS idle_gaps,
       (max(b) - min(a) - sum(b - a)) / 3.6e9 AS idle_hours
FROM stretches GROUP BY taxi_id, day
""")


def taxi_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxi and date of the clean trips: hours with the meter running and idle gaps."""
    return utilisation(clean_trips_in(spark, data_dir))


def empty_moves(clean: DataFrame, lookup: DataFrame) -> DataFrame:
    """From where to where taxis drive empty: ``from_zone, to_zone, moves, median_minutes``.

    A move leads from a dropoff to the taxi's next pickup, with none of its trips
    under way in between. Trips that end, or start, at the same moment each make a move.
    Exact repeats of a trip count once; trips without a taxi or with a dropoff that
    isn't after the pickup don't count. ``lookup`` is the zone lookup; a cell with
    several zones counts once for each, and moves without a zone at either end are
    left out.

    Trips are swept by pickup time for each taxi: where a pickup is later than all
    dropoffs before it, the taxi was empty since the last of them.
    """
    start, stop = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    others = [c for c in clean.columns if c not in ("taxi_id", "tpep_pickup_datetime", "tpep_dropoff_datetime")]
    trips = (
        clean.where(F.col("taxi_id").isNotNull() & (stop > start))
        .select(
            "taxi_id",
            start.alias("_start"),
            stop.alias("_stop"),
            F.col("pickup_h3_index").alias("_to"),
            F.col("dropoff_h3_index").alias("_from"),
            F.xxhash64(*others).alias("_rest"),
        )
        .distinct()
    )
    # the trips that start together are one step of the sweep; those that end last, so far, wait for the next pickup
    together = trips.groupBy("taxi_id", "_start").agg(
        F.max("_stop").alias("_stop"), F.collect_list("_to").alias("_tos")
    )
    before = Window.partitionBy("taxi_id").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    gaps = (
        together.select("taxi_id", "_start", "_tos", F.max("_stop").over(before).alias("_free"))
        .where(F.col("_start") > F.col("_free"))
        .select("taxi_id", F.col("_free").alias("_stop"), F.col("_start").alias("_next"), F.explode("_tos").alias("_to"))
    )
    zones = lookup.where(F.col("zone").isNotNull() & F.col("h3_index_hex").isNotNull()).select("zone", "h3_index_hex")
    zones = broadcast_if_bounded(zones)
    return (
        trips.select("taxi_id", "_stop", "_from")
        .join(gaps, ["taxi_id", "_stop"])
        .join(zones.select(F.col("h3_index_hex").alias("_from"), F.col("zone").alias("from_zone")), "_from")
        .join(zones.select(F.col("h3_index_hex").alias("_to"), F.col("zone").alias("to_zone")), "_to")
        .groupBy("from_zone", "to_zone")
        .agg(F.count(F.lit(1)).alias("moves"), F.median(minutes_between("_stop", "_next")).alias("median_minutes"))
    )


# All pairs of a taxi's trips with none of its trips under way between them.
VACANT_MOVES_SQL = with_ctes(CLEAN_TRIPS_CTE, """
trips AS (
    SELECT DISTINCT * FROM clean WHERE taxi_id IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime
),
next_pickup AS (
    SELECT a.taxi_id, a.tpep_dropoff_datetime AS free, min(b.tpep_pickup_datetime) AS busy
    FROM (SELECT DISTINCT taxi_id, tpep_dropoff_datetime FROM trips) a
    JOIN trips b ON a.taxi_id = b.taxi_id AND b.tpep_dropoff_datetime > a.tpep_dropoff_datetime
    GROUP BY 1, 2
    HAVING min(b.tpep_pickup_datetime) > a.tpep_dropoff_datetime
),
zones AS (SELECT lower(hex(h3_index)) AS cell, zone FROM zone_cells WHERE zone IS NOT NULL)""", """
SELECT f.zone AS from_zone, t.zone AS to_zone, count(*) AS moves,
       median(epoch_us(n.busy) - epoch_us(n.free)) / 6e7 AS median_minutes
FROM next_pickup n
JOIN trips a ON a.taxi_id = n.taxi_id AND a.tpep_dropoff_datetime = n.free
JOIN trips b ON b.taxi_id = n.taxi_id AND b.tpep_pickup_datetime = n.busy
JOIN zones f ON f.cell = a.dropoff_h3_index
JOIN zones t ON t.cell = b.pickup_h3_index
GROUP BY 1, 2
""")


def vacant_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where taxis drive empty between zones, how often and for how long."""
    frames = load(spark, data_dir)
    clean = clean_trips(frames.trips, frames.erasure_requests, CleaningRules())
    return empty_moves(clean, zone_lookup(frames.zone_cells))


def trip_time_estimates(spark: SparkSession, data_dir: str, cutoff: str = "2015-02-08 00:00:00") -> DataFrame:
    """Actual and estimated minutes of every clean trip from ``cutoff`` on, learned from the trips before."""
    clean = clean_trips_in(spark, data_dir).where(F.col("tpep_dropoff_datetime") > F.col("tpep_pickup_datetime"))
    return estimate_minutes(clean, cutoff).select(
        "taxi_id", "tpep_pickup_datetime", "trip_distance", "pickup_h3_index", "dropoff_h3_index", "actual_minutes", "estimated_minutes"
    )
