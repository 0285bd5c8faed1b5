"""Streaming versions of the cleaning, erasure and report jobs.

Trip records and erasure requests arrive as Parquet files in a folder and are
read with a fixed schema. Every job keeps its progress in a checkpoint folder:
stopped and started again with the same folders, it resumes where it stopped,
and its sink neither loses nor repeats a row.

* ``clean trips``: filters and a stream-static anti join against the erasure
  ids, appended to a Parquet file sink (exactly once through the sink's log).
* running counts (pickups per zone, trips per date and hour, zone-hour windows,
  route counts): each micro-batch keeps its own counts, which are summed when read.
  No watermark is set, so late rows always count.
* ``erasure``: each micro-batch of requests quarantines unreadable ones and
  rewrites the taxi buckets of the trip table that hold newly erased taxis.
* ``report job``: each micro-batch of trips is reduced to a small summary, and the
  seven reports are rewritten from the sum of all of them.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.functions.columns import hour_of_day, pickup_date
from tripwright.operators import reports as R
from tripwright.operators.erasure import erase_taxis
from tripwright.operators.filters import filter_distance_cap, filter_fully_geocoded
from tripwright.operators.geocode import geocode_trips
from tripwright.operators.joins import have_at_most
from tripwright.operators.summary import KEYS, trip_summary
from tripwright.plans.pipeline import WORKING_SET_COLUMNS, CleaningRules, in_period_with_distance
from tripwright.plans.report_job import publish, published
from tripwright.plans.tables import apply_new_erasure_requests, erased_trip_table
from tripwright.sources.erasure import (
    erasure_id_keys,
    erasure_ids,
    read_erasure_requests,
    rejected_erasure_requests,
)
from tripwright.sources.files import TripInputs
from tripwright.sources.partitions import BatchCounts
from tripwright.sources.storage import new_job_folder
from tripwright.sources.trips import TRIP_SCHEMA
from tripwright.sources.zones import read_zone_cells, zone_lookup

ERASURE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("taxi_id", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    name_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` (names matching ``name_glob``) as a stream.

    ``folder`` may also be a single file: a stream can only watch folders, so it then
    watches the file's folder for that name.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(path):
        folder, name_glob = path.getParent().toString(), path.getName()
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def streaming_working_set(
    trips: DataFrame,
    erasure_requests: DataFrame,
    zone_cells: DataFrame,
    rules: CleaningRules = CleaningRules(),
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """The working set of a trip stream: row filters, then stream-static joins
    against the erasure ids and the zone lookup."""
    clean = erase_taxis(
        in_period_with_distance(trips, rules),
        erasure_id_keys(erasure_requests),
        max_broadcast_rows=rules.max_broadcast_rows,
        size_bound=erasure_requests,
    )
    labelled = geocode_trips(filter_distance_cap(clean, rules.cap), zone_lookup(zone_cells), rules.max_broadcast_rows)
    return filter_fully_geocoded(labelled).select(*WORKING_SET_COLUMNS, *extra_columns)


# --- clean trips -----------------------------------------------------------------


def run_stream_clean_trips(
    spark: SparkSession,
    trip_folder: str,
    erasure_requests: DataFrame,
    sink: str,
    checkpoint: str,
    name_glob: str = "*.parquet",
    rules: CleaningRules = CleaningRules(),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the clean rows of newly arrived trip files to a Parquet sink; return the sink."""
    trips = read_file_stream(spark, trip_folder, TRIP_SCHEMA, name_glob, max_files_per_trigger)
    clean = erase_taxis(
        in_period_with_distance(trips, rules),
        erasure_id_keys(erasure_requests),
        max_broadcast_rows=rules.max_broadcast_rows,
        size_bound=erasure_requests,
    )
    _run(clean.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.schema(TRIP_SCHEMA).parquet(sink)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame, DataFrame]:
    """The path of the trip table, a file or a folder of parts, and the two other inputs."""
    inputs = TripInputs.in_folder(data_dir)
    return inputs.trips, read_erasure_requests(spark, inputs.erasure_requests), read_zone_cells(spark, inputs.zone_cells)


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips computed by a stream over the trip files of ``data_dir``."""
    trips, requests, _ = _inputs(spark, data_dir)
    folder = new_job_folder(spark, "stream_clean_trips")
    return run_stream_clean_trips(
        spark, trips, requests, f"{folder}/sink", f"{folder}/checkpoint"
    )


# --- running counts ------------------------------------------------------------------


def run_stream_counts(
    spark: SparkSession,
    trip_folder: str,
    erasure_requests: DataFrame,
    zone_cells: DataFrame,
    keys: list,
    key_names: list[str],
    count_name: str,
    table_root: str,
    checkpoint: str,
    name_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    then: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Running row counts of the working set per key.

    Each micro-batch keeps its own counts, so a batch costs the same however long the
    stream has run. Rows count however late they arrive. ``then`` is called after every
    micro-batch with the whole table and the batch id, also when a batch is
    repeated after a restart.
    """
    trips = read_file_stream(spark, trip_folder, TRIP_SCHEMA, name_glob, max_files_per_trigger)
    ws = streaming_working_set(trips, erasure_requests, zone_cells)
    def count(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))

    table = BatchCounts(spark, table_root, count(ws).schema, key_names)

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.put(batch_id, count(batch))
        if then:
            then(table.total(), batch_id)

    _run(ws.writeStream.foreachBatch(sink), checkpoint)
    return table.total()


def stream_pickups_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 2 kept current by a stream: working-set pickups per pickup zone."""
    trips, requests, zones = _inputs(spark, data_dir)
    folder = new_job_folder(spark, "stream_pickups_by_zone")
    return run_stream_counts(
        spark, trips, requests, zones, [F.col("pickup_zone").alias("zone")], ["zone"],
        "number_of_pickups", f"{folder}/table", f"{folder}/checkpoint",
    )


def stream_trips_by_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working-set trips per pickup date and hour kept current by a stream; late
    rows always count in their own date and hour (no watermark)."""
    trips, requests, zones = _inputs(spark, data_dir)
    folder = new_job_folder(spark, "stream_trips_by_date_hour")
    return run_stream_counts(
        spark, trips, requests, zones,
        [pickup_date().alias("pickup_date"), hour_of_day().alias("hour_of_day")],
        ["pickup_date", "hour_of_day"], "trips", f"{folder}/table", f"{folder}/checkpoint",
    )


def run_stream_zone_hour_windows(
    spark: SparkSession,
    trip_folder: str,
    erasure_requests: DataFrame,
    zone_cells: DataFrame,
    table_root: str,
    checkpoint: str,
    name_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Working-set pickups per zone in one-hour windows of the pickup's wall clock.

    A trip counts in its own window, however late it arrives.
    """
    ts = F.col("tpep_pickup_datetime")
    start = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    table = run_stream_counts(
        spark, trip_folder, erasure_requests, zone_cells,
        [F.col("pickup_zone"), start.alias("window_start")],
        ["pickup_zone", "window_start"], "trips", table_root, checkpoint, name_glob, max_files_per_trigger,
    )
    return table.select(
        "pickup_zone",
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "trips",
    )


def stream_zone_hour_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone and one-hour window; rows count however late they arrive."""
    trips, requests, zones = _inputs(spark, data_dir)
    folder = new_job_folder(spark, "stream_zone_hour_windows")
    return run_stream_zone_hour_windows(
        spark, trips, requests, zones, f"{folder}/table", f"{folder}/checkpoint"
    )


def run_stream_top_destinations(
    spark: SparkSession,
    trip_folder: str,
    erasure_requests: DataFrame,
    zone_cells: DataFrame,
    root: str,
    name_glob: str = "*.parquet",
    k: int = 5,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Route counts kept by a stream; after each micro-batch the top ``k``
    destinations of every pickup zone are rewritten from them."""

    def rank(routes: DataFrame, batch_id: int) -> None:
        R.rank_destinations(routes).where(F.col("rank") <= k).write.mode("overwrite").parquet(f"{root}/top")

    run_stream_counts(
        spark, trip_folder, erasure_requests, zone_cells, ["pickup_zone", "dropoff_zone"],
        ["pickup_zone", "dropoff_zone"], "number_of_dropoffs", f"{root}/routes", f"{root}/checkpoint",
        name_glob, max_files_per_trigger, rank,
    )
    return spark.read.parquet(f"{root}/top")


def stream_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 6 kept current by a stream of trip files."""
    trips, requests, zones = _inputs(spark, data_dir)
    return run_stream_top_destinations(
        spark, trips, requests, zones, new_job_folder(spark, "stream_top_destinations")
    )


# --- erasure -------------------------------------------------------------------------


def run_stream_erasure(
    spark: SparkSession,
    request_folder: str,
    trips: DataFrame,
    root: str,
    name_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply erasure requests arriving as files to a trip table that starts as ``trips``.

    Each micro-batch writes its unreadable requests to the quarantine (one
    folder per batch, replaced if the batch is replayed) and erases the taxis
    of its valid requests, rewriting only the taxi buckets that hold them;
    requests are logged by id, so none is applied twice.
    Returns the trip table and the quarantine.
    """
    table = erased_trip_table(spark, f"{root}/trips")
    quarantine = f"{root}/quarantine"
    requests = read_file_stream(spark, request_folder, ERASURE_REQUEST_SCHEMA, name_glob, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rejected_erasure_requests(batch).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        apply_new_erasure_requests(table, trips, batch)

    _run(requests.writeStream.foreachBatch(apply), f"{root}/checkpoint")
    if not table.exists():
        # No request has arrived yet: the table is still the source.
        return trips, spark.createDataFrame([], ERASURE_REQUEST_SCHEMA.add("reason", T.StringType()))
    return table.read(), spark.read.parquet(quarantine)


def stream_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table after erasure requests read as a stream have been applied."""
    inputs = TripInputs.in_folder(data_dir)
    trips = spark.read.parquet(inputs.trips)
    table, _ = run_stream_erasure(
        spark, inputs.erasure_requests, trips, new_job_folder(spark, "stream_erasure")
    )
    return table


# --- the report job --------------------------------------------------------------------

def run_stream_report_job(
    spark: SparkSession,
    trip_folder: str,
    erasure_requests: DataFrame,
    zone_cells: DataFrame,
    output_base: str,
    state_root: str,
    name_glob: str = "*.parquet",
    rules: CleaningRules = CleaningRules(),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the seven reports current from a stream of trip files.

    Each micro-batch is read once into a summary of its clean trips, which is kept in
    a partition of its own; then the reports are published from the sum of all
    summaries. Returns ``report, rows`` read back from the files after the last batch.
    """
    ids, lookup = erasure_ids(erasure_requests), zone_lookup(zone_cells)
    ids_small, lookup_small = have_at_most([erasure_requests, zone_cells], rules.max_broadcast_rows)

    def summarise(trips: DataFrame) -> DataFrame:
        clean = erase_taxis(in_period_with_distance(trips, rules), ids, broadcast=ids_small)
        return trip_summary(clean, lookup, ids, rules.cap, False, lookup_small, ids_small)

    schema = summarise(spark.createDataFrame([], TRIP_SCHEMA)).schema
    kept = BatchCounts(spark, f"{state_root}/summaries", schema, ["part", *KEYS])

    def apply(batch: DataFrame, batch_id: int) -> None:
        kept.put(batch_id, summarise(batch))
        publish(kept.total(), output_base)

    trips = read_file_stream(spark, trip_folder, TRIP_SCHEMA, name_glob, max_files_per_trigger)
    _run(trips.writeStream.foreachBatch(apply), f"{state_root}/checkpoint")
    counts = [
        report.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        for name, report in published(spark, output_base).items()
    ]
    return functools.reduce(DataFrame.unionByName, counts)


def stream_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-report job kept current from the trip files of ``data_dir``."""
    trips, requests, zones = _inputs(spark, data_dir)
    folder = new_job_folder(spark, "stream_report_job")
    return run_stream_report_job(
        spark, trips, requests, zones, f"{folder}/reports", f"{folder}/state"
    )



STREAM_ZONE_HOUR_WINDOWS_SQL = """
WITH ids AS (
    SELECT DISTINCT TRY_CAST(trim(taxi_id, ' ' || chr(9) || chr(13) || chr(10)) AS INTEGER) AS taxi_id
    FROM erasure_requests
    WHERE regexp_full_match(trim(taxi_id, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
),
lookup AS (SELECT lower(hex(h3_index)) AS cell, zone, borough FROM zone_cells)
SELECT p.zone AS pickup_zone, date_trunc('hour', c.tpep_pickup_datetime) AS window_start,
       date_trunc('hour', c.tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end, count(*) AS trips
FROM trip_records c
JOIN lookup p ON c.pickup_h3_index = p.cell
JOIN lookup d ON c.dropoff_h3_index = d.cell
WHERE c.tpep_pickup_datetime BETWEEN TIMESTAMP '2015-01-15 00:00:00' AND TIMESTAMP '2015-02-15 00:00:00'
  AND c.trip_distance > 0 AND c.trip_distance <= 65
  AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.taxi_id = c.taxi_id)
  AND p.zone IS NOT NULL AND p.borough IS NOT NULL AND d.zone IS NOT NULL AND d.borough IS NOT NULL
GROUP BY 1, 2, 3
"""
