"""Jobs that write tables: the erased trip table, incremental erasure, the
date-hour count table, the working set split by date, the deduplicated trips
and the CSV round trips.

Each query function writes under a new folder in the shared job area (see
``sources.storage``) and returns the written rows read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.functions.columns import pickup_date, wall_clock
from tripwright.operators import reports as R
from tripwright.operators.erasure import erase_taxis
from tripwright.operators.joins import DEFAULT_BROADCAST_ROWS, has_at_most
from tripwright.operators.reconcile import together
from tripwright.plans.pipeline import WORKING_SET_COLUMNS, load, working_set_of
from tripwright.plans.reports import dropoffs_by_zone, dropoffs_by_zone_counted, fare_by_distance
from tripwright.sources.csv import read_csv_typed, write_csv_files, write_single_csv
from tripwright.sources.erasure import erasure_id_keys
from tripwright.sources.partitions import BatchCounts, TripBuckets
from tripwright.sources.storage import new_job_folder
from tripwright.sources.trips import TRIP_SCHEMA
from tripwright.sources.zones import ZONE_SCHEMA


class ErasureNotApplied(RuntimeError):
    """A written trip table still holds a trip of an erased taxi."""


def holds_erased_trips(table: DataFrame, ids: DataFrame) -> bool:
    """Whether any row of ``table`` still carries one of ``ids``.

    A semi join that stops at the first match: broadcast while the id list is
    small, shuffled otherwise.
    """
    side = ids.select("taxi_id")
    if has_at_most(side, DEFAULT_BROADCAST_ROWS):
        side = F.broadcast(side)
    return table.select("taxi_id").join(side, "taxi_id", "left_semi").limit(1).count() > 0


def write_erased_trips(spark: SparkSession, trips: DataFrame, requests: DataFrame, path: str) -> DataFrame:
    """Write ``trips`` without any trip of an erased taxi to ``path``, replacing it.

    Nothing else is filtered. The written table is read back and checked: the
    job fails if an erased id remains. Returns the table read back.
    """
    ids = erasure_id_keys(requests)
    erase_taxis(trips, ids, size_bound=requests).write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    if holds_erased_trips(written, ids):
        raise ErasureNotApplied(f"trips of erased taxis remain in {path}")
    return written


def erase_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-to-be-forgotten job: the trip table rewritten without erased taxis."""
    frames = load(spark, data_dir)
    return write_erased_trips(spark, frames.trips, frames.erasure_requests, new_job_folder(spark, "erased_trips"))


def apply_new_erasure_requests(table: TripBuckets, source_trips: DataFrame, requests: DataFrame) -> bool:
    """Apply the requests that the table hasn't recorded yet; return whether there were any.

    The first call builds the table from ``source_trips`` without the trips of the
    requested taxis. Later calls rewrite only the partitions that hold a newly erased
    taxi. Requests are recorded once their taxis are gone; after a stop before that
    they are applied again, which changes nothing.
    """
    new = requests.join(table.applied(), "request_id", "left_anti")
    if new.limit(1).count() == 0:
        return False
    ids = erasure_id_keys(new)
    if not table.exists():
        table.create(erase_taxis(source_trips, ids, size_bound=new))
    else:
        # at most as many as the table has partitions
        buckets = [r["b"] for r in ids.select(table.bucket().alias("b")).distinct().collect()]
        current = table.read_buckets(buckets)
        if holds_erased_trips(current, ids):
            table.replace(buckets, erase_taxis(current, ids, size_bound=new))
    table.record(new)
    return True


def erased_trip_table(spark: SparkSession, root: str) -> TripBuckets:
    """The erased trip table kept under ``root``."""
    return TripBuckets(spark, root, TRIP_SCHEMA)


def erasure_incremental(
    spark: SparkSession, data_dir: str, cutoff: str = "2015-02-01 00:00:00"
) -> DataFrame:
    """Erase with the requests before ``cutoff``, then apply the later ones to the
    already erased table; a third pass finds nothing new. Returns the final table."""
    frames = load(spark, data_dir)
    table = erased_trip_table(spark, new_job_folder(spark, "erased_trips_incremental"))
    earlier = frames.erasure_requests.where(F.col("requested_at") < wall_clock(cutoff))
    apply_new_erasure_requests(table, frames.trips, earlier)
    apply_new_erasure_requests(table, frames.trips, frames.erasure_requests)
    apply_new_erasure_requests(table, frames.trips, frames.erasure_requests)
    return table.read()


def upsert_date_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per date and hour kept current by merging batches: vendor 1 creates
    the table, the other vendors' trips are merged in, and merging them again
    changes nothing."""
    ws = working_set_of(load(spark, data_dir), extra_columns=("vendor_id",))
    first = R.trips_by_date_hour(ws.where(F.col("vendor_id").eqNullSafe(1)))
    rest = R.trips_by_date_hour(ws.where(~F.col("vendor_id").eqNullSafe(1)))
    table = BatchCounts(spark, new_job_folder(spark, "date_hour_counts"), first.schema, ["pickup_date", "hour_of_day"])
    table.put("vendor 1", first)
    table.put("other vendors", rest)
    table.put("other vendors", rest)
    return table.total()


WORKING_SET_BY_DATE_SCHEMA = T.StructType(
    [
        T.StructField("pickup_zone", T.StringType()),
        T.StructField("pickup_borough", T.StringType()),
        T.StructField("dropoff_zone", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("dropoff_borough", T.StringType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("pickup_date", T.DateType()),
    ]
)


def write_by_date(df: DataFrame, path: str, date_column: str = "pickup_date") -> None:
    """Write ``df`` into one folder per date, replacing ``path``.

    The REBALANCE hint groups rows by date so each task writes few files, and
    lets adaptive execution split a busy date over several writers.
    """
    df.hint("rebalance", date_column).write.mode("overwrite").partitionBy(date_column).parquet(path)


def working_set_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working set written as a table split into folders by pickup date."""
    ws = working_set_of(load(spark, data_dir)).withColumn("pickup_date", pickup_date())
    path = new_job_folder(spark, "working_set_by_date")
    write_by_date(ws, path)
    return spark.read.schema(WORKING_SET_BY_DATE_SCHEMA).parquet(path).select(
        *WORKING_SET_COLUMNS, "pickup_date"
    )


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table written with every repeated record kept once."""
    path = new_job_folder(spark, "deduplicated_trips")
    load(spark, data_dir).trips.distinct().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


#: How many copies of a record are numbered in one step.
COPIES = 10_000


def record_id(trips: DataFrame) -> Column:
    """A text that equal rows share and different rows don't: the SHA-256 of all values.

    Each value is written with its length and NULL as a dash, so no two rows read
    alike. NaN equals NaN and 0.0 equals -0.0, as in a GROUP BY.
    """
    def written(name: str, kind: str) -> Column:
        text = F.col(name).cast("string")
        if kind in ("double", "float"):
            text = F.when(text == "-0.0", "0.0").otherwise(text)
        return F.coalesce(F.concat(F.char_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[written(*c) for c in trips.dtypes]), 256)


def with_record_ids(trips: DataFrame) -> DataFrame:
    """Every trip record with a ``trip_id`` from its own values and the number of its ``copy``.

    Repeated records are counted, not put in order, so one that arrived very often is
    a single row until its copies are written out again. They are counted after the
    shuffle: before it, a task would keep all rows of its files in memory and on disk
    to find next to no repeats.
    """
    counted = together(trips).groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_n"))
    blocks = counted.withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"), F.lit(COPIES).cast("long"))))
    copies = F.sequence(F.col("_from"), F.least(F.col("_n"), F.col("_from") + COPIES - 1))
    return blocks.select(*trips.columns, record_id(trips).alias("trip_id"), F.explode(copies).alias("copy"))


def keyed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table written with an id for every record."""
    path = new_job_folder(spark, "keyed_trips")
    with_record_ids(load(spark, data_dir).trips).write.parquet(path)
    return spark.read.parquet(path)


def zone_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup written as header CSV and read back with a fixed schema."""
    path = new_job_folder(spark, "zone_cells_csv")
    write_csv_files(load(spark, data_dir).zone_cells.select("h3_index", "zone", "borough"), path)
    return read_csv_typed(spark, path, ZONE_SCHEMA)


DROPOFFS_BY_ZONE_SCHEMA = "zone string, average_total_fare double, average_trip_distance double"


def sink_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 4 saved twice into one folder as a single header CSV file and read back;
    the second save replaces the first."""
    path = new_job_folder(spark, "dropoffs_by_zone_csv")
    # A first save of another report (with a count column) that the second must replace.
    write_single_csv(dropoffs_by_zone_counted(spark, data_dir), path)
    write_single_csv(dropoffs_by_zone(spark, data_dir), path)
    return read_csv_typed(spark, path, DROPOFFS_BY_ZONE_SCHEMA)


FARE_BY_DISTANCE_SCHEMA = "trip_distance int, average_total_fare double, number_of_trips bigint"


def read_lines_in_order(df: DataFrame) -> DataFrame:
    """Number the rows of a single-file read 1, 2, 3... in file order.

    ``monotonically_increasing_id`` grows with the file offset within and across
    the splits of one file; the window runs over a report of bounded size.
    """
    ordered = df.withColumn("_pos", F.monotonically_increasing_id())
    return ordered.select(
        F.row_number().over(Window.orderBy("_pos")).cast("int").alias("line"), *df.columns
    )


def ordered_fare_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 1 written as one CSV file sorted by distance bin (NULL bin first),
    read back with each row's line number."""
    path = new_job_folder(spark, "fare_by_distance_sorted")
    write_single_csv(fare_by_distance(spark, data_dir), path, order_by=[F.asc_nulls_first("trip_distance")])
    return read_lines_in_order(read_csv_typed(spark, path, FARE_BY_DISTANCE_SCHEMA))


ERASE_TRIPS_TABLE_SQL = """
WITH ids AS (
    SELECT DISTINCT TRY_CAST(trim(taxi_id, ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) AS taxi_id
    FROM erasure_requests
    WHERE regexp_full_match(trim(taxi_id, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
)
SELECT * FROM trip_records t WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.taxi_id = t.taxi_id)
"""

WORKING_SET_BY_DATE_SQL = """
WITH lookup AS (SELECT lower(hex(h3_index)) AS cell, zone, borough FROM zone_cells),
ids AS (
    SELECT DISTINCT TRY_CAST(trim(taxi_id, ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) AS taxi_id
    FROM erasure_requests
    WHERE regexp_full_match(trim(taxi_id, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
)
SELECT p.zone AS pickup_zone, p.borough AS pickup_borough, d.zone AS dropoff_zone,
       c.fare_amount, c.trip_distance, d.borough AS dropoff_borough, c.tpep_pickup_datetime,
       CAST(c.tpep_pickup_datetime AS DATE) AS pickup_date
FROM trip_records c
JOIN lookup p ON c.pickup_h3_index = p.cell
JOIN lookup d ON c.dropoff_h3_index = d.cell
WHERE c.tpep_pickup_datetime BETWEEN TIMESTAMP '2015-01-15 00:00:00' AND TIMESTAMP '2015-02-15 00:00:00'
  AND c.trip_distance > 0 AND c.trip_distance <= 65
  AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.taxi_id = c.taxi_id)
  AND p.zone IS NOT NULL AND p.borough IS NOT NULL AND d.zone IS NOT NULL AND d.borough IS NOT NULL
"""

DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM trip_records"

ZONE_CSV_ROUNDTRIP_SQL = "SELECT h3_index, zone, borough FROM zone_cells"
