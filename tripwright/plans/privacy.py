"""For those who answer for the taxis' privacy: how long erasures take, which published
figures rest on a single taxi, and single trips that can be published."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.functions.columns import distance_bin, hour_of_day, hour_start, parse_int_id, pickup_date
from tripwright.operators.filters import GEO_LABELS
from tripwright.operators.joins import broadcast_if_bounded
from tripwright.plans.pipeline import clean_trips_in, load, working_set_in
from tripwright.plans.sql_base import ERASURE_IDS_CTE, WORKING_SET_CTE, with_ctes
from tripwright.sources.storage import ensure_checkpoint_dir, new_job_folder

log = logging.getLogger(__name__)


def backlog(requests: DataFrame, log: DataFrame, trips: DataFrame) -> DataFrame:
    """Per day: erasure requests received, applied and pending, the trip records that
    still carry a requested taxi, and the age of the oldest pending request.

    A request is applied on the first date that ``log`` has for it, and one applied
    request erases its taxi for good. Requests with an unreadable taxi id don't count.
    Requests and trips become changes per day, so nothing is joined by day ranges.
    """
    first_applied = log.groupBy("request_id").agg(F.to_date(F.min("applied_at")).alias("applied"))
    handled = (
        requests.select("request_id", parse_int_id("taxi_id").alias("taxi_id"), F.to_date("requested_at").alias("received"))
        .where(F.col("taxi_id").isNotNull())
        .join(first_applied, "request_id", "left")
    )
    cohorts = handled.groupBy("received", "applied").agg(F.count(F.lit(1)).alias("n"))
    waited = F.col("applied").isNull() | (F.col("applied") > F.col("received"))
    opened = F.when(waited, F.col("n")).otherwise(0)
    changes = cohorts.select(
        F.inline(
            F.array(
                F.struct(F.col("received").alias("day"), F.col("n").alias("received"), F.lit(0).alias("applied"), opened.alias("opened")),
                F.struct(F.col("applied").alias("day"), F.lit(0).alias("received"), F.col("n").alias("applied"), (-opened).alias("opened")),
            )
        )
    ).where(F.col("day").isNotNull())
    daily = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("received", "applied", "opened")])

    taxis = handled.groupBy("taxi_id").agg(F.min("received").alias("received"), F.min("applied").alias("applied"))
    carried = (
        trips.select("taxi_id", pickup_date().alias("day"))
        .join(broadcast_if_bounded(taxis), "taxi_id")
        .groupBy(F.greatest("day", "received").alias("since"), "applied")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("applied").isNull() | (F.col("applied") > F.col("since")))
        .select(F.inline(F.array(F.struct(F.col("since").alias("day"), F.col("n").alias("left")), F.struct(F.col("applied").alias("day"), (-F.col("n")).alias("left")))))
        .groupBy("day")
        .agg(F.sum("left").alias("left"))
    )

    # From which day on the requests of one date are the oldest pending ones, and until when.
    by_date = Window.orderBy("received").rowsBetween(Window.unboundedPreceding, -1)
    never = F.lit("9999-12-31").cast("date")
    oldest = (
        cohorts.groupBy("received")
        .agg(F.max(F.coalesce("applied", never)).alias("until"))
        .withColumn("day", F.greatest("received", F.max("until").over(by_date)))
        .where(F.col("day") < F.col("until"))
        .select("day", F.struct(F.col("received").alias("since"), "until").alias("oldest"))
    )

    # Windows without a partition see one row per calendar day.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    days = days.select(F.explode(F.sequence("first", "last")).alias("day"))
    return (
        days.join(daily, "day", "left")
        .join(carried, "day", "left")
        .join(oldest, "day", "left")
        .withColumn("oldest", F.last("oldest", ignorenulls=True).over(so_far))
        .select(
            "day",
            F.coalesce("received", F.lit(0)).alias("received"),
            F.coalesce("applied", F.lit(0)).alias("applied"),
            F.sum(F.coalesce("opened", F.lit(0))).over(so_far).alias("pending"),
            F.sum(F.coalesce("left", F.lit(0))).over(so_far).alias("records_left"),
            F.when(F.col("oldest.until") > F.col("day"), F.datediff("day", "oldest.since")).alias("oldest_pending_days"),
        )
    )


ERASURE_BACKLOG_SQL = with_ctes(ERASURE_IDS_CTE, """
requests AS (
    SELECT taxi_id, CAST(requested_at AS DATE) AS received, CAST(applied_at AS DATE) AS applied
    FROM erasure_parsed LEFT JOIN (SELECT request_id, min(applied_at) AS applied_at FROM erasure_log GROUP BY 1) USING (request_id)
    WHERE taxi_id IS NOT NULL
),
taxis AS (SELECT taxi_id, min(received) AS received, min(applied) AS applied FROM requests GROUP BY 1),
days AS (
    SELECT CAST(unnest(generate_series(min(least(received, applied)), max(greatest(received, applied)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM requests
),
pending AS (
    SELECT day, count(*) AS pending, min(received) AS oldest
    FROM days JOIN requests ON received <= day AND (applied IS NULL OR applied > day) GROUP BY day
),
carried AS (
    SELECT day, count(*) AS records_left
    FROM days JOIN taxis x ON x.received <= day AND (x.applied IS NULL OR x.applied > day)
              JOIN trip_records t ON t.taxi_id = x.taxi_id AND CAST(t.tpep_pickup_datetime AS DATE) <= day
    GROUP BY day
)""", """
SELECT day, (SELECT count(*) FROM requests WHERE received = day) AS received,
       (SELECT count(*) FROM requests WHERE applied = day) AS applied,
       coalesce(pending, 0) AS pending, coalesce(records_left, 0) AS records_left,
       CAST(day - oldest AS INTEGER) AS oldest_pending_days
FROM days LEFT JOIN pending USING (day) LEFT JOIN carried USING (day)
""")


def erasure_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many erasure requests wait, and how many trip records they concern."""
    frames = load(spark, data_dir)
    return backlog(frames.erasure_requests, spark.read.parquet(f"{data_dir}/erasure_log.parquet"), frames.trips)


def disclosure(clean: DataFrame, working_set: DataFrame, k: int = 5) -> DataFrame:
    """The trips and different taxis behind every line of the seven reports.

    ``working_set`` needs ``taxi_id``. Trips are counted per taxi first, so a busy
    zone is spread over its taxis, and a taxi is counted without a distinct.
    """
    def line(report: str, label, dropoff_zone=None):
        dropoff_zone = F.lit(None).cast("string") if dropoff_zone is None else F.col(dropoff_zone)
        return F.struct(F.lit(report).alias("report"), label.alias("label"), dropoff_zone.alias("dropoff_zone"))

    in_bins = clean.select("taxi_id", line("insight_1", distance_bin().cast("string")).alias("line"))
    in_set = working_set.select(
        "taxi_id",
        F.explode(
            F.array(
                line("insight_2", F.col("pickup_zone")),
                line("insight_3", F.col("pickup_borough")),
                line("insight_4", F.col("dropoff_zone")),
                line("insight_5", F.col("dropoff_borough")),
                line("insight_6", F.col("pickup_zone"), "dropoff_zone"),
                line("insight_7", hour_of_day()),
            )
        ).alias("line"),
    )
    lines = (
        in_bins.unionAll(in_set)
        .groupBy("line", "taxi_id")
        .agg(F.count(F.lit(1)).alias("trips"))
        .groupBy("line")
        .agg(F.sum("trips").alias("trips"), F.count("taxi_id").alias("taxis"))
        .select("line.*", "trips", "taxis")
    )
    # Only the report of top destinations has several lines per label.
    order = Window.partitionBy("report", "label").orderBy(F.desc("trips"), "dropoff_zone")
    return lines.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).drop("_rank")


REPORT_DISCLOSURE_SQL = with_ctes(WORKING_SET_CTE, """
routes AS (
    SELECT pickup_zone, dropoff_zone, count(*) AS trips, count(DISTINCT taxi_id) AS taxis,
           row_number() OVER (PARTITION BY pickup_zone ORDER BY count(*) DESC, dropoff_zone) AS place
    FROM ws GROUP BY 1, 2
)""", """
SELECT 'insight_1' AS report, CAST(TRY_CAST(round(trip_distance) AS INTEGER) AS VARCHAR) AS label,
       NULL AS dropoff_zone, count(*) AS trips, count(DISTINCT taxi_id) AS taxis FROM clean GROUP BY 2
UNION ALL SELECT 'insight_2', pickup_zone, NULL, count(*), count(DISTINCT taxi_id) FROM ws GROUP BY 2
UNION ALL SELECT 'insight_3', pickup_borough, NULL, count(*), count(DISTINCT taxi_id) FROM ws GROUP BY 2
UNION ALL SELECT 'insight_4', dropoff_zone, NULL, count(*), count(DISTINCT taxi_id) FROM ws GROUP BY ws.dropoff_zone
UNION ALL SELECT 'insight_5', dropoff_borough, NULL, count(*), count(DISTINCT taxi_id) FROM ws GROUP BY 2
UNION ALL SELECT 'insight_6', pickup_zone, dropoff_zone, trips, taxis FROM routes WHERE place <= 5
UNION ALL SELECT 'insight_7', strftime(tpep_pickup_datetime, '%H'), NULL, count(*), count(DISTINCT taxi_id) FROM ws GROUP BY 2
""")


def report_disclosure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the seven reports with the trips and different taxis behind it."""
    return disclosure(clean_trips_in(spark, data_dir), working_set_in(spark, data_dir, ("taxi_id",)))


def write_release(working_set: DataFrame, path: str, min_taxis: int = 5) -> int:
    """Writes the trips that hide among those of ``min_taxis`` taxis to ``path``; returns how many are withheld.

    ``working_set`` needs ``taxi_id``. Trips of one hour and route are released if
    enough different taxis made them. The rest is grouped by boroughs alone and
    released without zones if that is enough. A trip without a taxi id hides no
    other, but is released with its group. Neither taxi ids nor exact times are
    written, and rows are sorted so that their order tells nothing either.
    """
    spark = working_set.sparkSession
    ensure_checkpoint_dir(spark)
    boroughs = ["pickup_hour", "pickup_borough", "dropoff_borough"]
    rows = working_set.select(
        hour_start().alias("pickup_hour"), *GEO_LABELS, distance_bin().alias("trip_distance"), "fare_amount", "taxi_id"
    )
    # One row per taxi in each group, however many trips it made.
    taxis = (
        rows.groupBy("pickup_hour", *GEO_LABELS, "taxi_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_by_zone", F.count("taxi_id").over(Window.partitionBy("pickup_hour", *GEO_LABELS)) >= min_taxis)
    )
    by_borough = taxis.where(~F.col("_by_zone")).groupBy(*boroughs).agg((F.count_distinct("taxi_id") >= min_taxis).alias("_by_borough"))
    groups = (
        taxis.groupBy("pickup_hour", *GEO_LABELS, "_by_zone")
        .agg(F.sum("_rows").alias("_rows"))
        .join(by_borough, boroughs, "left")
        .withColumn("_released", F.col("_by_zone") | F.coalesce("_by_borough", F.lit(False)))
        .checkpoint()
    )
    zones = [F.when(F.col("_by_zone"), F.col(c)).alias(c) for c in ("pickup_zone", "dropoff_zone")]
    released = rows.join(groups.where("_released").select("pickup_hour", *GEO_LABELS, "_by_zone"), ["pickup_hour", *GEO_LABELS]).select(
        "pickup_hour", zones[0], "pickup_borough", zones[1], "dropoff_borough", "trip_distance", "fare_amount"
    )
    released.hint("rebalance", "pickup_hour").sortWithinPartitions(*released.columns).write.parquet(path)
    return groups.where("NOT _released").agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]


RELEASE_TRIPS_SQL = with_ctes(WORKING_SET_CTE, """
trips AS (SELECT *, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour FROM ws),
by_zone AS (
    SELECT pickup_hour, pickup_zone, pickup_borough, dropoff_zone, dropoff_borough FROM trips
    GROUP BY ALL HAVING count(DISTINCT taxi_id) >= 5
),
rest AS (SELECT * FROM trips ANTI JOIN by_zone USING (pickup_hour, pickup_zone, pickup_borough, dropoff_zone, dropoff_borough)),
by_borough AS (
    SELECT pickup_hour, pickup_borough, dropoff_borough FROM rest GROUP BY ALL HAVING count(DISTINCT taxi_id) >= 5
)""", """
SELECT pickup_hour, pickup_zone, pickup_borough, dropoff_zone, dropoff_borough,
       CAST(round(trip_distance) AS INTEGER) AS trip_distance, fare_amount
FROM trips SEMI JOIN by_zone USING (pickup_hour, pickup_zone, pickup_borough, dropoff_zone, dropoff_borough)
UNION ALL
SELECT pickup_hour, NULL, pickup_borough, NULL, dropoff_borough, CAST(round(trip_distance) AS INTEGER), fare_amount
FROM rest SEMI JOIN by_borough USING (pickup_hour, pickup_borough, dropoff_borough)
""")


def release_trips(spark: SparkSession, data_dir: str, min_taxis: int = 5) -> DataFrame:
    """The trips of the working set that can be published one by one, as written; logs how many can't."""
    path = new_job_folder(spark, "released_trips")
    withheld = write_release(working_set_in(spark, data_dir, ("taxi_id",)), path, min_taxis)
    log.warning("%d trips withheld: fewer than %d taxis share their hour and boroughs", withheld, min_taxis)
    return spark.read.parquet(path)
