"""Jobs that write files and tables: the report job, CSV round trips, erasure
tables, upserts and reconciliation."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripwright.operators.reconcile import ColumnMismatch, table_diff, tables_equal
from tripwright.plans import report_job as J
from tripwright.plans import reports, tables
from tripwright.plans.pipeline import load
from tripwright.sources.erasure import erasure_ids
from tripwright.sources.csv import read_csv_typed, write_csv_files, write_single_csv
from tripwright.sources.files import TripInputs
from tripwright.sources.partitions import BatchCounts, TripBuckets

from conftest import same_rows


def _data_files(folder):
    return sorted(p for p in glob.glob(os.path.join(folder, "part-*")) if not p.endswith(".crc"))


def test_report_job_writes_one_csv_per_report_and_reruns_cleanly(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="reports-")
    counts = {r.report: r.rows for r in J.run_report_job(spark, TripInputs.in_folder(tiny_dir), out).collect()}
    assert sorted(counts) == [f"insight_{i}" for i in range(1, 8)]
    expected_rows = {
        "insight_1": reports.fare_by_distance(spark, tiny_dir).count(),
        "insight_2": reports.pickups_by_zone(spark, tiny_dir).count(),
        "insight_6": reports.top_destinations(spark, tiny_dir).count(),
        "insight_7": reports.trips_per_hour(spark, tiny_dir).count(),
    }
    for name, n in expected_rows.items():
        assert counts[name] == n
    headers = {}
    for name in counts:
        files = _data_files(os.path.join(out, name))
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as fh:
            headers[name] = fh.readline().strip()
    assert headers["insight_3"] == "zone,number_of_pickups"
    assert headers["insight_5"] == "borough,number_of_dropoffs,average_total_fare,average_trip_distance"
    assert headers["insight_6"] == "pickup_zone,dropoff_zone,number_of_dropoffs,rank"
    # A leftover file from an older run disappears on rerun.
    stale = os.path.join(out, "insight_2", "part-99999-stale.csv")
    with open(stale, "w", encoding="utf-8") as fh:
        fh.write("zone,number_of_pickups\nold,1\n")
    J.run_report_job(spark, TripInputs.in_folder(tiny_dir), out).collect()
    assert not os.path.exists(stale)
    assert len(_data_files(os.path.join(out, "insight_2"))) == 1


def test_report_job_with_no_trips_writes_headers(spark, tiny_dir):
    folder = tempfile.mkdtemp(prefix="empty-")
    trips = spark.read.parquet(os.path.join(tiny_dir, "trip_records.parquet")).limit(0)
    trips.write.parquet(os.path.join(folder, "trip_records.parquet"))
    for name in ("erasure_requests", "zone_cells"):
        spark.read.parquet(os.path.join(tiny_dir, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    out = os.path.join(folder, "out")
    counts = {r.report: r.rows for r in J.run_report_job(spark, TripInputs.in_folder(folder), out).collect()}
    assert set(counts.values()) == {0}
    for name in counts:
        files = _data_files(os.path.join(out, name))
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as fh:
            assert fh.readline().strip() != ""


def test_consistency_checks_pass(spark, small_dir):
    got = {r.check: r.passed for r in J.report_consistency_check(spark, small_dir).collect()}
    assert got == {name: True for name in J.CHECKS}


def test_csv_round_trip_keeps_odd_strings(spark):
    # Made-up labels exercising blanks, quotes, separators and non-ASCII letters.
    rows = [(1, " Lead", "Tail "), (2, 'Quote "q"', "a,b"), (3, None, ""), (4, "Łąka/Ørsted & Co's", "x\\y"), (4, "Łąka/Ørsted & Co's", "x\\y")]
    df = spark.createDataFrame(rows, "h3_index long, zone string, borough string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "zones")
    write_csv_files(df, path)
    back = read_csv_typed(spark, path, "h3_index long, zone string, borough string")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_single_csv_overwrites_and_sorts(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "r")
    df = spark.createDataFrame([(3, 1.0), (None, 2.0), (1, 3.0)], "trip_distance int, v double").repartition(3)
    write_single_csv(df.where("v > 10"), path)
    write_single_csv(df, path, order_by=[F.asc_nulls_first("trip_distance")])
    files = _data_files(path)
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["trip_distance,v", ",2.0", "1,3.0", "3,1.0"]


def test_ordered_fare_report_is_in_bin_order(spark, small_dir):
    rows = tables.ordered_fare_report(spark, small_dir).orderBy("line").collect()
    bins = [r.trip_distance for r in rows]
    assert bins[0] is None and bins[1:] == sorted(bins[1:])
    assert [r.line for r in rows] == list(range(1, len(rows) + 1))


def test_erased_table_and_incremental_erasure_agree(spark, small_dir):
    full = tables.erase_trips_table(spark, small_dir)
    incremental = tables.erasure_incremental(spark, small_dir)
    assert tables_equal(full, incremental).first()["equal"]


def test_incremental_erasure_applies_each_request_once(spark, small_dir):
    frames = load(spark, small_dir)
    table = tables.erased_trip_table(spark, os.path.join(tempfile.mkdtemp(prefix="erase-"), "t"))
    assert tables.apply_new_erasure_requests(table, frames.trips, frames.erasure_requests)
    assert not tables.apply_new_erasure_requests(table, frames.trips, frames.erasure_requests)
    assert table.applied().count() == frames.erasure_requests.count()


def _files(root):
    return {f: os.path.getmtime(f) for f in glob.glob(os.path.join(root, "**", "*.parquet"), recursive=True) if os.path.isfile(f)}


def _stored_taxis(spark, root):
    """The taxi ids in every file under ``root`` that has some."""
    trips = [f for f in _files(root) if "/applied/" not in f]
    return {r.taxi_id for r in spark.read.parquet(*trips).select("taxi_id").distinct().collect()}


def test_erased_taxis_leave_no_file_also_after_a_stop(spark, small_dir, monkeypatch):
    frames = load(spark, small_dir)
    root = os.path.join(tempfile.mkdtemp(prefix="erase-files-"), "t")
    # made-up requests for taxis that have trips
    taxis = [r.taxi_id for r in frames.trips.where("taxi_id IS NOT NULL").select("taxi_id").distinct().orderBy("taxi_id").limit(3).collect()]
    requests = spark.createDataFrame([(i, str(t)) for i, t in enumerate(taxis)], "request_id long, taxi_id string")
    table = tables.erased_trip_table(spark, root)
    tables.apply_new_erasure_requests(table, frames.trips, requests.where("request_id = 0"))
    before = _files(f"{root}/trips")
    tables.apply_new_erasure_requests(table, frames.trips, requests.where("request_id = 1"))
    after = _files(f"{root}/trips")
    assert not _stored_taxis(spark, root) & set(taxis[:2])
    assert len(set(before) - set(after)) <= 2 < len(set(before) & set(after))  # one partition is rewritten

    # stopped after the staging table was written: whoever opens the table next ends the step
    with monkeypatch.context() as stopped:
        stopped.setattr(TripBuckets, "_publish", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.apply_new_erasure_requests(table, frames.trips, requests)
    assert glob.glob(f"{root}/staged/_bucket=*")  # in partitions already, so ending the step shuffles nothing
    reopened = tables.erased_trip_table(spark, root)
    assert not _stored_taxis(spark, root) & set(taxis)
    assert tables.apply_new_erasure_requests(reopened, frames.trips, requests)
    left = frames.trips.where(~F.coalesce(F.col("taxi_id").isin(taxis), F.lit(False)))
    assert tables_equal(reopened.read(), left).first()["equal"]


def test_a_partition_can_lose_all_its_taxis(spark):
    schema = "taxi_id int, trip_distance double"
    trips = spark.createDataFrame([(i, 1.0) for i in range(20)], schema)
    root = tempfile.mkdtemp(prefix="erase-all-") + "/t"
    table = TripBuckets(spark, root, trips.schema, buckets=4)
    requests = spark.createDataFrame([(i, str(i)) for i in range(20)], "request_id long, taxi_id string")
    tables.apply_new_erasure_requests(table, trips, requests.where("request_id = 0"))
    tables.apply_new_erasure_requests(table, trips, requests)
    assert table.read().count() == 0


def test_report_job_reads_csv_requests_and_lookup(spark, tiny_dir):
    folder = tempfile.mkdtemp(prefix="csv-inputs-")
    inputs = TripInputs.in_folder(tiny_dir)
    frames = load(spark, tiny_dir)
    taxis = [r.taxi_id for r in erasure_ids(frames.erasure_requests).collect()]
    # a made-up list with two ids that can't be read
    spark.createDataFrame([(str(t),) for t in [*taxis, "12a", ""]], "taxi string").write.option("header", True).csv(f"{folder}/ids.csv")
    write_csv_files(frames.zone_cells.select("h3_index", "zone", "borough"), f"{folder}/zones.csv")
    from_csv = TripInputs(inputs.trips, f"{folder}/ids.csv", f"{folder}/zones.csv")
    J.run_report_job(spark, from_csv, f"{folder}/a", quarantine=f"{folder}/rejected").collect()
    J.run_report_job(spark, inputs, f"{folder}/b").collect()
    for name, schema in J.REPORT_SCHEMAS.items():
        a, b = ([tuple(r) for r in read_csv_typed(spark, f"{folder}/{side}/{name}", schema).collect()] for side in "ab")
        assert same_rows(a, b)
    rejected = {(r.taxi_id, r.reason) for r in spark.read.parquet(f"{folder}/rejected").collect()}
    assert rejected == {("12a", "malformed"), ("", "missing")}


def test_failed_check_publishes_nothing(spark, tiny_dir, monkeypatch):
    out = os.path.join(tempfile.mkdtemp(prefix="failed-"), "reports")
    figures = J.clean_trip_figures
    monkeypatch.setattr(J, "clean_trip_figures", lambda *a: figures(*a) | {"erased_rows": 1})
    with pytest.raises(J.ReportCheckFailed, match="no_erased_ids"):
        J.run_report_job(spark, TripInputs.in_folder(tiny_dir), out)
    assert not os.path.exists(out)


def test_written_table_with_an_erased_taxi_is_refused(spark, monkeypatch):
    trips = spark.createDataFrame([(1, 2.0), (2, 3.0)], "taxi_id int, trip_distance double")
    requests = spark.createDataFrame([(1, "1")], "request_id long, taxi_id string")
    monkeypatch.setattr(tables, "erase_taxis", lambda rows, ids, size_bound=None: rows)
    with pytest.raises(tables.ErasureNotApplied):
        tables.write_erased_trips(spark, trips, requests, os.path.join(tempfile.mkdtemp(prefix="refused-"), "t"))


def test_a_batch_counts_once_however_often_it_comes(spark):
    a = spark.createDataFrame([("d1", "00", 2), ("d1", "01", 1)], "pickup_date string, hour_of_day string, trips long")
    b = spark.createDataFrame([("d1", "01", 5), ("d2", "00", 1)], a.schema)
    table = BatchCounts(spark, os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t"), a.schema, ["pickup_date", "hour_of_day"])
    for name, batch in (("a", a), ("b", b), ("b", b), ("none", a.limit(0))):
        table.put(name, batch)
    assert sorted(map(tuple, table.total().collect())) == [("d1", "00", 2), ("d1", "01", 6), ("d2", "00", 1)]


def test_upsert_date_hour_counts_equals_direct_counts(spark, small_dir):
    got = [tuple(r) for r in tables.upsert_date_hour_counts(spark, small_dir).collect()]
    expected = [tuple(r) for r in reports.trips_by_date_hour(spark, small_dir).collect()]
    assert same_rows(got, expected)


def test_table_diff_counts_copies_and_nulls(spark):
    left = spark.createDataFrame([(1, None, 1.0), (1, None, 1.0), (2, "x", float("nan")), (3, "y", 0.0)], "a int, b string, c double")
    right = spark.createDataFrame([(None, 1.0, 1), ("x", float("nan"), 2), ("y", 0.0, 3), ("y", 0.0, 3), ("y", 0.0, 3)], "b string, c double, a int")
    got = sorted((r.side, r.a) for r in table_diff(left, right).collect())
    assert got == [("left", 1), ("right", 3), ("right", 3)]
    assert not tables_equal(left, right).first()["equal"]
    assert tables_equal(left, left.select("c", "b", "a")).first()["equal"]
    with pytest.raises(ColumnMismatch):
        table_diff(left, right.withColumnRenamed("a", "z"))


def test_table_diff_replicates_large_counts(spark):
    left = spark.range(25_003).select(F.lit(7).alias("k"))
    right = spark.range(3).select(F.lit(7).alias("k"))
    assert table_diff(left, right).count() == 25_000


def test_working_set_by_date_folders_hold_one_date(spark, small_dir):
    df = tables.working_set_by_date(spark, small_dir)
    files = df.select(F.input_file_name().alias("f"), "pickup_date").distinct().collect()
    for r in files:
        assert f"pickup_date={r.pickup_date.isoformat()}" in r.f
