"""Streaming jobs over trip files arriving in several pieces, stopped and
restarted from their checkpoints: the final sink equals the batch result."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripwright.operators.reconcile import tables_equal
from tripwright.plans import cleaning, inputs, reports, tables
from tripwright.sources.csv import read_csv_typed
from tripwright.plans.pipeline import load
from tripwright.sources.trips import TRIP_SCHEMA
from tripwright.streaming import jobs as S

from conftest import same_rows

PIECES = 4


@pytest.fixture(scope="module")
def arrivals(spark, small_dir):
    """The sf0.01 trips cut into four files of consecutive rows. Files arrive in
    order, and late rows (days older than their neighbours) arrive after later
    hours have been seen. Returns the folder holding the pieces."""
    root = tempfile.mkdtemp(prefix="arrivals-")
    trips = spark.read.schema(TRIP_SCHEMA).parquet(os.path.join(small_dir, "trip_records.parquet"))
    # Contiguous runs of the file, in file order; the window spans only the test table.
    position = F.row_number().over(Window.orderBy(F.monotonically_increasing_id())) - 1
    pieces = trips.withColumn("_piece", F.floor(position * PIECES / trips.count()))
    for i in range(PIECES):
        pieces.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(os.path.join(root, f"piece{i}"))
    return root


def _deliver(arrivals_root: str, folder: str, upto: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i in range(upto):
        src_dir = os.path.join(arrivals_root, f"piece{i}")
        for name in os.listdir(src_dir):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"trips-{i}-{name}")
                if not os.path.exists(target):
                    with open(os.path.join(src_dir, name), "rb") as a, open(target, "wb") as b:
                        b.write(a.read())


def test_clean_trip_stream_resumes_without_loss_or_repeats(spark, small_dir, arrivals):
    frames = load(spark, small_dir)
    work = tempfile.mkdtemp(prefix="stream-clean-")
    incoming = os.path.join(work, "in")
    _deliver(arrivals, incoming, 2)
    S.run_stream_clean_trips(spark, incoming, frames.erasure_requests, f"{work}/sink", f"{work}/ckpt", max_files_per_trigger=1)
    _deliver(arrivals, incoming, PIECES)
    result = S.run_stream_clean_trips(spark, incoming, frames.erasure_requests, f"{work}/sink", f"{work}/ckpt", max_files_per_trigger=1)
    assert tables_equal(result, cleaning.clean_trips(spark, small_dir)).first()["equal"]


def test_running_counts_resume(spark, small_dir, arrivals):
    frames = load(spark, small_dir)
    work = tempfile.mkdtemp(prefix="stream-counts-")
    incoming = os.path.join(work, "in")
    args = dict(max_files_per_trigger=1)
    _deliver(arrivals, incoming, 1)
    S.run_stream_counts(spark, incoming, frames.erasure_requests, frames.zone_cells,
                        [F.col("pickup_zone").alias("zone")], ["zone"], "number_of_pickups",
                        f"{work}/t", f"{work}/ckpt", **args)
    _deliver(arrivals, incoming, PIECES)
    got = S.run_stream_counts(spark, incoming, frames.erasure_requests, frames.zone_cells,
                              [F.col("pickup_zone").alias("zone")], ["zone"], "number_of_pickups",
                              f"{work}/t", f"{work}/ckpt", **args)
    expected = reports.pickups_by_zone(spark, small_dir)
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_zone_hour_windows_count_late_rows(spark, small_dir, arrivals):
    frames = load(spark, small_dir)
    work = tempfile.mkdtemp(prefix="stream-windows-")
    incoming = os.path.join(work, "in")
    _deliver(arrivals, incoming, PIECES)
    got = S.run_stream_zone_hour_windows(spark, incoming, frames.erasure_requests, frames.zone_cells,
                                         f"{work}/t", f"{work}/ckpt", max_files_per_trigger=1)
    assert got.agg(F.sum("trips")).first()[0] == cleaning.working_set(spark, small_dir).count()
    assert got.where(F.minute("window_start") != 0).count() == 0


def test_top_destinations_stream_matches_batch(spark, small_dir, arrivals):
    frames = load(spark, small_dir)
    work = tempfile.mkdtemp(prefix="stream-top-")
    incoming = os.path.join(work, "in")
    _deliver(arrivals, incoming, PIECES)
    got = S.run_stream_top_destinations(spark, incoming, frames.erasure_requests, frames.zone_cells, work, max_files_per_trigger=2)
    expected = reports.top_destinations(spark, small_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def _drop_file(df, folder: str, name: str) -> None:
    """Write ``df`` as one Parquet file named ``name`` into ``folder``."""
    staging = tempfile.mkdtemp(prefix="staging-")
    df.coalesce(1).write.mode("overwrite").parquet(staging + "/t")
    part = [f for f in os.listdir(staging + "/t") if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(staging, "t", part), "rb") as a, open(os.path.join(folder, name), "wb") as b:
        b.write(a.read())


def test_erasure_stream_resumes_and_quarantines(spark, small_dir):
    frames = load(spark, small_dir)
    work = tempfile.mkdtemp(prefix="stream-erasure-")
    incoming = os.path.join(work, "in")
    requests = frames.erasure_requests
    _drop_file(requests.where("request_id % 2 = 0"), incoming, "requests-0.parquet")
    S.run_stream_erasure(spark, incoming, frames.trips, f"{work}/state")
    _drop_file(requests.where("request_id % 2 = 1"), incoming, "requests-1.parquet")
    table, quarantine = S.run_stream_erasure(spark, incoming, frames.trips, f"{work}/state")
    assert tables_equal(table, tables.erase_trips_table(spark, small_dir)).first()["equal"]
    assert quarantine.count() == inputs.erasure_request_validation(spark, small_dir).count()
    # A rerun with nothing new changes nothing.
    again, _ = S.run_stream_erasure(spark, incoming, frames.trips, f"{work}/state")
    assert again.count() == table.count()


def test_report_stream_matches_batch_reports(spark, small_dir, arrivals):
    frames = load(spark, small_dir)
    work = tempfile.mkdtemp(prefix="stream-report-")
    incoming = os.path.join(work, "in")
    _deliver(arrivals, incoming, 2)
    S.run_stream_report_job(spark, incoming, frames.erasure_requests, frames.zone_cells, f"{work}/out", f"{work}/state", max_files_per_trigger=1)
    _deliver(arrivals, incoming, PIECES)
    counts = {r.report: r.rows for r in S.run_stream_report_job(
        spark, incoming, frames.erasure_requests, frames.zone_cells, f"{work}/out", f"{work}/state", max_files_per_trigger=1
    ).collect()}
    assert counts["insight_2"] == reports.pickups_by_zone(spark, small_dir).count()
    assert counts["insight_6"] == reports.top_destinations(spark, small_dir).count()
    got = read_csv_typed(spark, f"{work}/out/insight_5", "borough string, number_of_dropoffs bigint, average_total_fare double, average_trip_distance double")
    expected = reports.dropoffs_by_borough(spark, small_dir)
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def test_a_trip_weeks_late_counts_in_its_own_window(spark, small_dir):
    frames = load(spark, small_dir)
    work = tempfile.mkdtemp(prefix="stream-late-")
    one = cleaning.clean_trips(spark, small_dir).join(
        frames.zone_cells.where("zone IS NOT NULL AND borough IS NOT NULL").select(F.lower(F.hex("h3_index")).alias("pickup_h3_index")).distinct(),
        "pickup_h3_index", "left_semi",
    ).where("trip_distance < 60").withColumn("dropoff_h3_index", F.col("pickup_h3_index")).limit(1)
    for k, day in enumerate(("2015-02-10", "2015-02-11", "2015-01-20")):
        late = one.withColumn("tpep_pickup_datetime", F.lit(f"{day} 08:30:00").cast("timestamp_ntz"))
        _drop_file(late.select(*frames.trips.columns), f"{work}/in", f"{k}.parquet")
        got = S.run_stream_zone_hour_windows(spark, f"{work}/in", frames.erasure_requests, frames.zone_cells, f"{work}/t", f"{work}/ckpt")
        assert got.agg(F.countDistinct("window_start"), F.sum("trips")).first() == (k + 1, k + 1)


def test_streams_read_tables_stored_as_folders(spark, tiny_dir):
    folder = tempfile.mkdtemp(prefix="tables-")
    for table in ("trip_records", "erasure_requests", "zone_cells"):
        spark.read.parquet(f"{tiny_dir}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    for query in (S.stream_clean_trips, S.stream_erasure, S.stream_pickups_by_zone, S.stream_top_destinations):
        whole, parts = query(spark, tiny_dir), query(spark, folder)
        assert whole.count() == parts.count() > 0
        assert whole.exceptAll(parts).count() == 0
