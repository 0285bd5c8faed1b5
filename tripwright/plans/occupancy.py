"""Trips as stretches of time: how many taxis are busy at once, which taxi ids are
several vehicles, and which rides could have been one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.functions.columns import row_hashes, wall_clock, wall_micros
from tripwright.plans.pipeline import clean_trips_in, working_set_in
from tripwright.plans.sql_base import CLEAN_TRIPS_CTE, with_ctes, working_set_cte
from tripwright.sources.trips import TRIP_SCHEMA

HOUR = 3_600_000_000


def _timed(trips: DataFrame) -> DataFrame:
    """Trips of a known taxi that end after they start, with both times in microseconds."""
    start, stop = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    usable = trips.where(F.col("taxi_id").isNotNull() & (stop > start))
    return usable.withColumns({"_start": wall_micros(start), "_stop": wall_micros(stop)})


def _change(at: Column, by: int) -> Column:
    return F.struct(at.alias("at"), F.lit(by).cast("long").alias("by"))


def demand(clean: DataFrame) -> DataFrame:
    """Per hour, the most taxis occupied at one instant and the hours all of them are occupied.

    Trips without a taxi or with a dropoff that isn't after the pickup don't count.
    A taxi with overlapping trips is occupied once, and it is free again at the very
    instant of a dropoff. Hours without an occupied taxi have no row.

    Each trip adds the time that its taxi's earlier trips don't cover, as a change of
    +1 and one of -1. Changes are summed per instant before they are put in order, so
    an hour is at most as large as its number of different instants, and a trip that
    lasts for years is still two changes.
    """
    trips = _timed(clean).groupBy("taxi_id", "_start").agg(F.max("_stop").alias("_stop"))
    earlier = Window.partitionBy("taxi_id").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    uncovered = trips.withColumn("_start", F.greatest("_start", F.max("_stop").over(earlier))).where(F.col("_stop") > F.col("_start"))
    changes = (
        uncovered.select(F.inline(F.array(_change(F.col("_start"), 1), _change(F.col("_stop"), -1))))
        .groupBy(F.floor(F.col("at") / HOUR).alias("hour"), "at")
        .agg(F.sum("by").alias("by"))
    )
    begin = F.col("hour") * HOUR
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # All relative to the taxis that are occupied when the hour begins.
    hours = (
        changes.withColumn("level", F.sum("by").over(so_far))
        .groupBy("hour")
        .agg(
            F.greatest(F.max("level"), F.when(F.min("at") > F.max(begin), 0)).alias("peak"),
            F.sum(F.col("by") * (begin + HOUR - F.col("at"))).alias("micros"),
            F.sum("by").alias("by"),
        )
    )
    # Windows without a partition see one row per calendar hour.
    by_hour = Window.orderBy("hour")
    carried = hours.select(
        "*",
        F.sum("by").over(by_hour.rowsBetween(Window.unboundedPreceding, 0)).alias("after"),
        F.lead("hour").over(by_hour).alias("next"),
    )
    own = F.struct(
        "hour", (F.col("after") - F.col("by") + F.col("peak")).alias("peak"), ((F.col("after") - F.col("by")) * HOUR + F.col("micros")).alias("micros")
    )
    quiet = F.when(
        (F.col("after") > 0) & (F.col("next") > F.col("hour") + 1),
        F.transform(
            F.sequence(F.col("hour") + 1, F.col("next") - 1),
            lambda hour: F.struct(hour.alias("hour"), F.col("after").alias("peak"), (F.col("after") * HOUR).alias("micros")),
        ),
    )
    return (
        carried.select(F.inline(F.concat(F.array(own), F.coalesce(quiet, F.array()))))
        .where(F.col("peak") > 0)
        .select(
            (wall_clock("1970-01-01 00:00:00") + F.make_dt_interval(hours=F.col("hour").cast("int"))).alias("hour_start"),
            F.col("peak").alias("peak_taxis"),
            (F.col("micros") / HOUR).alias("taxi_hours"),
        )
    )


# Each taxi's trips are merged, cut at the hours, and counted at every instant where one starts.
FLEET_DEMAND_SQL = with_ctes(CLEAN_TRIPS_CTE, """
trips AS (
    SELECT taxi_id, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM clean
    WHERE taxi_id IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime
),
marked AS (
    SELECT *, max(b) OVER (PARTITION BY taxi_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM trips
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE seen IS NULL OR a > seen) OVER (PARTITION BY taxi_id ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS n
    FROM marked
),
stretches AS (SELECT min(a) AS a, max(b) AS b FROM numbered GROUP BY taxi_id, n),
dated AS (SELECT *, unnest(generate_series(date_trunc('hour', a), b, INTERVAL 1 HOUR)) AS hour_start FROM stretches),
parts AS (
    SELECT hour_start, greatest(a, hour_start) AS a, least(b, hour_start + INTERVAL 1 HOUR) AS b FROM dated WHERE b > hour_start
),
instants AS (SELECT DISTINCT hour_start, a AS instant FROM parts),
levels AS (
    SELECT i.hour_start, i.instant, count(*) AS taxis
    FROM instants i JOIN parts p ON p.hour_start = i.hour_start AND p.a <= i.instant AND p.b > i.instant
    GROUP BY 1, 2
)""", """
SELECT hour_start, max(taxis) AS peak_taxis, any_value(taxi_hours) AS taxi_hours
FROM levels JOIN (SELECT hour_start, sum(epoch_us(b) - epoch_us(a)) / 3.6e9 AS taxi_hours FROM parts GROUP BY 1) USING (hour_start)
GROUP BY hour_start
""")


def fleet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many taxis the city needs at once, for every hour of the clean trips."""
    return demand(clean_trips_in(spark, data_dir))


def id_conflicts(clean: DataFrame) -> DataFrame:
    """Taxi ids whose trips overlap: ``taxi_id, trips, conflicting_trips, vehicles``.

    Exact repeats of a trip count once. Trips without a taxi or with a dropoff that
    isn't after the pickup don't count, and a trip may start when another ends.
    ``vehicles`` is the largest number of trips under way at once.

    In order of pickup, a trip overlaps another if it starts before the last dropoff
    so far or ends after the next pickup. Only such trips go on to the count of
    vehicles; the others are one row per taxi.

    Trips are shuffled once, as their times and hashes of all columns. In order of
    both, repeats follow one another.
    """
    timed = _timed(clean).select("taxi_id", "_start", "_stop", F.struct(*row_hashes(clean)).alias("_id"))
    in_order = Window.partitionBy("taxi_id").orderBy("_start", "_stop", "_id")
    distinct = timed.withColumn("_repeat", F.lag("_id").over(in_order) == F.col("_id")).where(~F.coalesce("_repeat", F.lit(False)))
    by_start = Window.partitionBy("taxi_id").orderBy("_start", "_stop")
    last_stop = F.max("_stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    conflict = F.coalesce(F.col("_start") < last_stop, F.lit(False)) | F.coalesce(F.lead("_start").over(by_start) < F.col("_stop"), F.lit(False))
    trips = distinct.select("taxi_id", "_start", "_stop", conflict.alias("_conflict"))

    def change(at: str | None, by: int, trips: int, conflicts: int) -> Column:
        return F.struct(
            (F.col(at) if at else F.lit(None).cast("long")).alias("at"), F.lit(by).alias("by"), F.lit(trips).alias("trips"), F.lit(conflicts).alias("conflicts")
        )

    both_ends = F.array(change("_start", 1, 1, 1), change("_stop", -1, 0, 0))
    so_far = Window.partitionBy("taxi_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (
        trips.select("taxi_id", F.inline(F.when(F.col("_conflict"), both_ends).otherwise(F.array(change(None, 0, 1, 0)))))
        .groupBy("taxi_id", "at")
        .agg(*[F.sum(c).alias(c) for c in ("by", "trips", "conflicts")])
        .withColumn("level", F.sum("by").over(so_far))
        .groupBy("taxi_id")
        .agg(F.sum("trips").alias("trips"), F.sum("conflicts").alias("conflicting_trips"), F.max("level").alias("vehicles"))
        .where(F.col("conflicting_trips") > 0)
    )


# All pairs of a taxi's trips.
TAXI_ID_CONFLICTS_SQL = with_ctes(CLEAN_TRIPS_CTE, """
trips AS (
    SELECT row_number() OVER () AS n, taxi_id, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b
    FROM (SELECT DISTINCT * FROM clean WHERE taxi_id IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime)
),
crossings AS (
    SELECT x.taxi_id, x.n, count(*) FILTER (WHERE y.a <= x.a) AS at_start, count(*) AS others
    FROM trips x JOIN trips y ON x.taxi_id = y.taxi_id AND x.a < y.b AND y.a < x.b
    GROUP BY 1, 2
)""", """
SELECT taxi_id, count(*) AS trips, count(*) FILTER (WHERE others > 1) AS conflicting_trips, max(at_start) AS vehicles
FROM crossings GROUP BY taxi_id HAVING max(others) > 1
""")


def taxi_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi ids of the clean trips that can't be a single vehicle."""
    return id_conflicts(clean_trips_in(spark, data_dir))


def rides_saved(trips: DataFrame, max_wait_minutes: float = 5) -> DataFrame:
    """Per route, how many rides fewer there are if trips share taxis in pairs.

    ``trips`` has one row per trip and pair of zones. Two trips can share a taxi if
    their pickups are at most ``max_wait_minutes`` apart. Trips that follow one another
    within that time form a chain; pairing neighbours saves half of each chain, rounded
    down, and no pair can reach over the gap between two chains. Trips are counted per
    instant first, so a busy route is at most as long as its number of different
    pickup times.
    """
    route = ["pickup_zone", "dropoff_zone"]
    instants = trips.groupBy(*route, wall_micros("tpep_pickup_datetime").alias("_at")).agg(F.count(F.lit(1)).alias("_n"))
    in_order = Window.partitionBy(*route).orderBy("_at")
    gap = F.col("_at") - F.lag("_at").over(in_order) > int(max_wait_minutes * 60_000_000)
    return (
        instants.withColumn("_gap", F.coalesce(gap, F.lit(True)))
        .withColumn("_chain", F.count_if("_gap").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*route, "_chain")
        .agg(F.sum("_n").alias("_n"))
        .groupBy(*route)
        .agg(F.sum("_n").alias("trips"), F.sum(F.floor(F.col("_n") / 2)).alias("saved_rides"))
    )


# Trips are taken in order; one that its predecessor left alone, within the wait, joins it.
SHARED_RIDES_SQL = with_ctes(working_set_cte(tuple(c for c in TRIP_SCHEMA.names if c not in ("fare_amount", "trip_distance", "tpep_pickup_datetime"))), """
rides AS (
    SELECT DISTINCT * EXCLUDE (pickup_borough, dropoff_borough) FROM ws WHERE passenger_count IN (1, 2)
),
routes AS (
    SELECT pickup_zone, dropoff_zone, list(epoch_us(tpep_pickup_datetime) ORDER BY tpep_pickup_datetime) AS times FROM rides GROUP BY 1, 2
),
steps AS (
    SELECT pickup_zone, dropoff_zone, len(times) AS trips,
           list_transform(range(1, len(times) + 1), lambda i: {'at': times[i], 'alone': true, 'pairs': 0}) AS steps
    FROM routes
)""", """
SELECT pickup_zone, dropoff_zone, trips,
       list_reduce(steps, lambda x, y: CASE WHEN x.alone AND y.at - x.at <= 300000000
                                         THEN {'at': y.at, 'alone': false, 'pairs': x.pairs + 1}
                                         ELSE {'at': y.at, 'alone': true, 'pairs': x.pairs} END).pairs AS saved_rides
FROM steps
""")


def shared_rides(spark: SparkSession, data_dir: str, max_wait_minutes: float = 5) -> DataFrame:
    """How many rides of one or two passengers could be saved on each route of the working set.

    Exact repeats of a trip count once, and so does a trip whose cells are listed
    with the same zones more than once.
    """
    own = [c for c in TRIP_SCHEMA.names if c not in ("fare_amount", "trip_distance", "tpep_pickup_datetime")]
    rides = working_set_in(spark, data_dir, tuple(own)).where(F.col("passenger_count").isin(1, 2))
    return rides_saved(rides.drop("pickup_borough", "dropoff_borough").distinct(), max_wait_minutes)
