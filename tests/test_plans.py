"""Physical plans: filters and projections reach the scan, lookups are
broadcast, the top-k is a group limit, and nothing runs in Python."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import types as T

from tripwright.plans import cleaning, reports
from tripwright.sources.trips import TripSchemaError, check_trip_schema, read_trips


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_cleaning_filters_are_pushed_into_the_scan(spark, small_dir):
    text = plan(cleaning.clean_trips(spark, small_dir))
    assert "GreaterThan(trip_distance,0.0)" in text
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2015-01-15T00:00)" in text
    assert "LessThanOrEqual(tpep_pickup_datetime,2015-02-15T00:00)" in text


def test_reports_read_only_the_columns_they_need(spark, small_dir):
    text = plan(reports.pickups_by_zone(spark, small_dir))
    scan_schemas = [line for line in text.splitlines() if line.startswith("ReadSchema") and "trip_distance" in line]
    assert scan_schemas, text
    for line in scan_schemas:
        assert "tip_amount" not in line and "vendor_id" not in line and "total_amount" not in line


def test_lookups_are_broadcast_and_outer_joins_become_inner(spark, small_dir):
    text = plan(reports.pickups_by_zone(spark, small_dir))
    assert text.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in text
    assert "LeftOuter" not in text


def test_top_destinations_limits_each_group_before_the_window(spark, small_dir):
    assert "WindowGroupLimit" in plan(reports.top_destinations(spark, small_dir))


@pytest.mark.parametrize(
    "query",
    [reports.fare_by_distance, reports.trips_per_hour, reports.top_destinations, cleaning.working_set],
)
def test_no_python_in_the_plans(spark, small_dir, query):
    text = plan(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_trip_schema_check_names_the_column():
    good = T.StructType(
        [
            T.StructField("taxi_id", T.IntegerType()),
            T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
            T.StructField("trip_distance", T.DoubleType()),
            T.StructField("fare_amount", T.DoubleType()),
            T.StructField("pickup_h3_index", T.StringType()),
            T.StructField("dropoff_h3_index", T.StringType()),
        ]
    )
    check_trip_schema(good)
    with pytest.raises(TripSchemaError, match="fare_amount"):
        check_trip_schema(T.StructType([f for f in good.fields if f.name != "fare_amount"]))
    wrong = T.StructType([T.StructField(f.name, T.StringType()) if f.name == "taxi_id" else f for f in good.fields])
    with pytest.raises(TripSchemaError, match="taxi_id"):
        check_trip_schema(wrong)


def test_read_trips_fails_before_any_work(spark, small_dir):
    path = os.path.join(small_dir, "zone_cells.parquet")
    with pytest.raises(TripSchemaError, match="taxi_id"):
        read_trips(spark, path)


def test_results_do_not_depend_on_the_session_time_zone(spark, small_dir):
    queries = [cleaning.filter_time_range, reports.trips_by_date_hour, reports.trips_per_weekday_hour, reports.day_span]
    before = [sorted(map(str, q(spark, small_dir).collect())) for q in queries]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert [sorted(map(str, q(spark, small_dir).collect())) for q in queries] == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_operators_are_lazy_when_the_broadcast_is_decided(spark, small_dir):
    from tripwright.operators.geocode import geocode_trips
    from tripwright.operators.reports import top_destinations
    from tripwright.plans.pipeline import clean_trips, load, working_set
    from tripwright.sources.zones import zone_lookup

    frames = load(spark, small_dir)
    # Opening the tables reads their schemas; that happens before the check.
    opened = (frames.trips, frames.erasure_requests, frames.zone_cells)
    assert all(opened)
    tracker = spark.sparkContext.statusTracker()
    before = sorted(tracker.getJobIdsForGroup(None))
    clean = clean_trips(frames.trips, frames.erasure_requests, broadcast_ids=True)
    top_destinations(working_set(clean, frames.zone_cells, broadcast_lookup=True))
    geocode_trips(frames.trips, zone_lookup(frames.zone_cells), broadcast=True)
    assert sorted(tracker.getJobIdsForGroup(None)) == before


def test_large_sides_fall_back_to_shuffled_joins_with_the_same_result(spark, small_dir):
    from tripwright.operators.reports import pickups_by_zone
    from tripwright.plans.pipeline import CleaningRules, load, working_set_of

    frames = load(spark, small_dir)
    broadcast = sorted(map(tuple, pickups_by_zone(working_set_of(frames)).collect()))
    # Without a hint Spark would still broadcast these small tables on its own
    # estimate; switching that off too makes them behave like large sides.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = pickups_by_zone(working_set_of(frames, CleaningRules(max_broadcast_rows=0)))
        text = plan(shuffled)
        assert "BroadcastHashJoin" not in text
        assert "SortMergeJoin" in text or "ShuffledHashJoin" in text
        assert sorted(map(tuple, shuffled.collect())) == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
