"""Queries that audit the cleaning: funnel, coverage, unmatched cells,
duplicates, erasure audit and the cross-report consistency check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.columns import parse_int_id, wall_clock
from tripwright.operators import quality as Q
from tripwright.operators.joins import DEFAULT_BROADCAST_ROWS, has_at_most
from tripwright.plans.cleaning import capped_clean_trips
from tripwright.plans.pipeline import CleaningRules, load
from tripwright.plans.sql_base import CLEAN_TRIPS_CTE, ERASURE_IDS_CTE, with_ctes
from tripwright.sources.erasure import erasure_ids
from tripwright.sources.zones import zone_lookup

FUNNEL_STAGES = [
    "input",
    "time_range",
    "positive_distance",
    "not_erased",
    "distance_cap",
    "geocoded",
    "fully_labelled",
]


def funnel_counts(
    trips: DataFrame,
    erasure_requests: DataFrame,
    zone_cells: DataFrame,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Rows remaining after each cleaning step: ``step, stage, rows``.

    All seven counts come from one pass over the trips: each row is flagged for
    the row filters, marked when its taxi is erased (a join to the distinct id
    list, which never multiplies rows) and joined to per-cell lookup statistics
    to know how many rows geocoding would make of it and how many of those are
    fully labelled.
    """
    ids = erasure_ids(erasure_requests).withColumn("_erased", F.lit(True))
    if has_at_most(ids, rules.max_broadcast_rows):
        ids = F.broadcast(ids)
    base = trips.select(
        "taxi_id", "tpep_pickup_datetime", "trip_distance", "pickup_h3_index", "dropoff_h3_index"
    )
    flagged = Q.with_cell_stats(
        base.join(ids, on="taxi_id", how="left"), zone_lookup(zone_cells), rules.max_broadcast_rows
    )

    def holds(cond):
        return F.coalesce(cond, F.lit(False))

    in_range = holds(
        F.col("tpep_pickup_datetime").between(wall_clock(rules.start), wall_clock(rules.end))
    )
    positive = in_range & holds(F.col("trip_distance") > 0)
    kept = positive & F.col("_erased").isNull()
    capped = kept & holds(F.col("trip_distance") <= rules.cap)
    geocoded_rows = F.greatest(F.col("pickup_listed"), F.lit(1)) * F.greatest(
        F.col("dropoff_listed"), F.lit(1)
    )
    labelled_rows = F.col("pickup_labelled") * F.col("dropoff_labelled")
    totals = flagged.agg(
        F.count(F.lit(1)).alias("input"),
        F.count(F.when(in_range, 1)).alias("time_range"),
        F.count(F.when(positive, 1)).alias("positive_distance"),
        F.count(F.when(kept, 1)).alias("not_erased"),
        F.count(F.when(capped, 1)).alias("distance_cap"),
        F.coalesce(F.sum(F.when(capped, geocoded_rows)), F.lit(0)).cast("long").alias("geocoded"),
        F.coalesce(F.sum(F.when(capped, labelled_rows)), F.lit(0)).cast("long").alias("fully_labelled"),
    )
    stages = F.array(
        *[
            F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("stage"), F.col(name).alias("rows"))
            for i, name in enumerate(FUNNEL_STAGES)
        ]
    )
    return totals.select(F.explode(stages).alias("s")).select("s.step", "s.stage", "s.rows")


CLEANING_FUNNEL_SQL = with_ctes(ERASURE_IDS_CTE, """
lookup AS (SELECT lower(hex(h3_index)) AS cell, zone, borough FROM zone_cells),
s1 AS (SELECT * FROM trip_records
       WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2015-01-15 00:00:00'
                                      AND TIMESTAMP '2015-02-15 00:00:00'),
s2 AS (SELECT * FROM s1 WHERE trip_distance > 0),
s3 AS (SELECT * FROM s2 t WHERE NOT EXISTS (SELECT 1 FROM erasure_ids e WHERE e.taxi_id = t.taxi_id)),
s4 AS (SELECT * FROM s3 WHERE trip_distance <= 65),
s5 AS (SELECT s4.*, p.zone AS pz, p.borough AS pb, d.zone AS dz, d.borough AS db
       FROM s4 LEFT JOIN lookup p ON s4.pickup_h3_index = p.cell
               LEFT JOIN lookup d ON s4.dropoff_h3_index = d.cell)
""", """
SELECT * FROM (VALUES
    (1, 'input', (SELECT count(*) FROM trip_records)),
    (2, 'time_range', (SELECT count(*) FROM s1)),
    (3, 'positive_distance', (SELECT count(*) FROM s2)),
    (4, 'not_erased', (SELECT count(*) FROM s3)),
    (5, 'distance_cap', (SELECT count(*) FROM s4)),
    (6, 'geocoded', (SELECT count(*) FROM s5)),
    (7, 'fully_labelled', (SELECT count(*) FROM s5 WHERE pz IS NOT NULL AND pb IS NOT NULL
                                                     AND dz IS NOT NULL AND db IS NOT NULL))
) v(step, stage, "rows")
""")


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trip rows remain after each step of the report job."""
    frames = load(spark, data_dir)
    return funnel_counts(frames.trips, frames.erasure_requests, frames.zone_cells)


_CAPPED_CTE = CLEAN_TRIPS_CTE + """,
capped AS (SELECT * FROM clean WHERE trip_distance <= 65),
cells AS (SELECT DISTINCT lower(hex(h3_index)) AS cell FROM zone_cells WHERE h3_index IS NOT NULL)"""

GEOCODING_COVERAGE_SQL = with_ctes(_CAPPED_CTE, """
SELECT role, trips, matched, CASE WHEN trips > 0 THEN matched / trips END AS share FROM (
    SELECT 'pickup' AS role, count(*) AS trips,
           count(*) FILTER (WHERE pickup_h3_index IN (SELECT cell FROM cells)) AS matched
    FROM capped
    UNION ALL
    SELECT 'dropoff', count(*),
           count(*) FILTER (WHERE dropoff_h3_index IN (SELECT cell FROM cells))
    FROM capped)
""")


def geocoding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of capped clean trips whose pickup and dropoff cells the lookup lists."""
    frames = load(spark, data_dir)
    return Q.geocoding_coverage(capped_clean_trips(spark, data_dir), zone_lookup(frames.zone_cells))


UNMATCHED_CELLS_SQL = with_ctes(_CAPPED_CTE, """
SELECT role, cell, count(*) AS trips FROM (
    SELECT 'pickup' AS role, pickup_h3_index AS cell FROM capped
    UNION ALL
    SELECT 'dropoff', dropoff_h3_index FROM capped) e
WHERE NOT EXISTS (SELECT 1 FROM cells c WHERE c.cell = e.cell)
GROUP BY 1, 2
""")


def unmatched_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip cells the lookup cannot label and how many capped clean trips carry each."""
    frames = load(spark, data_dir)
    return Q.unmatched_cells(capped_clean_trips(spark, data_dir), zone_lookup(frames.zone_cells))


DUPLICATE_TRIPS_SQL = """
SELECT *, count(*) AS copies FROM trip_records GROUP BY ALL HAVING count(*) >= 2
"""


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records delivered more than once, with their number of copies."""
    return Q.duplicate_rows(load(spark, data_dir).trips)


def erasure_audit_of(
    trips: DataFrame, erasure_requests: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per valid erasure id: requests, first request time and trip rows it removes.

    Trips are counted over the whole table. While the id list is small the trips
    are filtered by a broadcast semi join before counting; otherwise they are
    counted per taxi first (a partial aggregation absorbs very active taxis) and
    then joined on the unique taxi id.
    """
    per_id = (
        erasure_requests.select(parse_int_id("taxi_id").alias("taxi_id"), "requested_at")
        .where(F.col("taxi_id").isNotNull())
        .groupBy("taxi_id")
        .agg(F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_requested_at"))
    )
    ids = per_id.select("taxi_id")
    if has_at_most(ids, max_broadcast_rows):
        removed = trips.select("taxi_id").join(F.broadcast(ids), on="taxi_id", how="left_semi")
        removed = removed.groupBy("taxi_id").agg(F.count(F.lit(1)).alias("trips_removed"))
    else:
        removed = (
            trips.where(F.col("taxi_id").isNotNull())
            .groupBy("taxi_id")
            .agg(F.count(F.lit(1)).alias("trips_removed"))
        )
    return per_id.join(removed, on="taxi_id", how="left").select(
        "taxi_id",
        "requests",
        "first_requested_at",
        F.coalesce(F.col("trips_removed"), F.lit(0)).alias("trips_removed"),
    )


ERASURE_AUDIT_SQL = with_ctes(ERASURE_IDS_CTE, """
SELECT e.taxi_id, count(*) AS requests, min(e.requested_at) AS first_requested_at,
       (SELECT count(*) FROM trip_records t WHERE t.taxi_id = e.taxi_id) AS trips_removed
FROM erasure_parsed e WHERE e.taxi_id IS NOT NULL GROUP BY e.taxi_id
""")


def erasure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxi that asked to be forgotten: requests, first request and trips removed."""
    frames = load(spark, data_dir)
    return erasure_audit_of(frames.trips, frames.erasure_requests)


TRIP_TIME_ANOMALIES_SQL = """
WITH t AS (
    SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS s FROM trip_records
), totals AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS missing_dropoff,
           count(*) FILTER (WHERE s < 0) AS dropoff_before_pickup,
           count(*) FILTER (WHERE s > 86400) AS over_24_hours,
           count(*) FILTER (WHERE s > 0 AND trip_distance > 0 AND NOT isnan(trip_distance)
                              AND trip_distance / (s / 3600.0) > 100) AS impossible_speed
    FROM t
)
SELECT kind, trips, CASE WHEN n > 0 THEN trips / n END AS share FROM (
    SELECT n, 'missing_dropoff' AS kind, missing_dropoff AS trips FROM totals
    UNION ALL SELECT n, 'dropoff_before_pickup', dropoff_before_pickup FROM totals
    UNION ALL SELECT n, 'over_24_hours', over_24_hours FROM totals
    UNION ALL SELECT n, 'impossible_speed', impossible_speed FROM totals)
"""


def trip_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records whose meter clock is missing, runs backwards, runs over a day
    or implies an impossible speed, counted per kind over the whole table."""
    return Q.trip_time_anomalies(load(spark, data_dir).trips)
