from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwright.operators.durations import estimate_minutes
from tripwright.plans.fleet import empty_moves, trip_time_estimates, utilisation
from tripwright.plans.pipeline import working_set_in
from tripwright.plans.privacy import backlog, write_release

TRIP = "taxi_id int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"


def at(day, hour=0, minute=0):
    return datetime(2015, 1, day, hour, minute)


def test_meter_time_counts_once_and_is_cut_at_midnight(spark):
    trips = [
        (1, at(20, 8), at(20, 10)),
        (1, at(20, 8), at(20, 10)),  # repeated
        (1, at(20, 9), at(20, 9, 30)),  # within the first
        (1, at(20, 10), at(20, 11)),  # touches it
        (1, at(20, 12, 30), at(20, 13)),
        (1, at(20, 23), at(22)),  # a whole day and no part of the 22nd
        (2, at(20, 8), at(20, 8)),
        (2, at(20, 8), None),
        (None, at(20, 8), at(20, 9)),
    ]
    got = {(r.taxi_id, r.day): tuple(r[2:]) for r in utilisation(spark.createDataFrame(trips, TRIP)).collect()}
    assert got == {
        (1, date(2015, 1, 20)): (pytest.approx(4.5), 2, pytest.approx(11.5)),
        (1, date(2015, 1, 21)): (24.0, 0, 0.0),
    }


def test_backlog_follows_each_request_until_it_is_applied(spark):
    requests = spark.createDataFrame(
        # Request texts made up for the test.
        [(1, " 7 ", at(10)), (2, "8", at(11, 23)), (3, "8", at(13)), (4, "no id", at(1)), (5, "9", at(12))],
        "request_id long, taxi_id string, requested_at timestamp_ntz",
    )
    log = spark.createDataFrame(
        [(1, None), (1, at(12, 5)), (1, at(14)), (2, at(13)), (4, at(30)), (5, at(12, 9))], "request_id long, applied_at timestamp_ntz"
    )
    trips = [(7, at(1), None), (7, at(11), None), (7, at(12), None), (8, at(12), None), (8, at(20), None), (9, at(2), None), (None, at(1), None)]
    got = backlog(requests, log, spark.createDataFrame(trips, TRIP)).orderBy("day").collect()
    assert [(r.day.day, *r[1:]) for r in got] == [
        (10, 1, 0, 1, 1, 0),
        (11, 1, 0, 2, 2, 1),
        (12, 1, 2, 1, 1, 1),
        (13, 1, 1, 1, 0, 0),
    ]


def test_no_requests_give_no_days(spark):
    requests = spark.createDataFrame([], "request_id long, taxi_id string, requested_at timestamp_ntz")
    log = spark.createDataFrame([], "request_id long, applied_at timestamp_ntz")
    assert backlog(requests, log, spark.createDataFrame([(7, at(1), None)], TRIP)).count() == 0


def test_moves_lead_from_the_last_dropoff_to_the_next_pickup(spark):
    trips = [
        (1, at(20, 8), at(20, 9), "x", "a", 1.0),
        (1, at(20, 8), at(20, 9), "x", "a", 1.0),  # exact repeat
        (1, at(20, 8), at(20, 9), "x", "b", 2.0),  # another trip at the same time
        (1, at(20, 8, 30), at(20, 8, 40), "b", "b", 1.0),  # within the first
        (1, at(20, 9, 30), at(20, 10), "b", "a", 1.0),
        (1, at(20, 9, 30), at(20, 9, 45), "a", "a", 1.0),
        (1, at(20, 10), at(20, 11), "a", "two", 1.0),  # no time between
        (1, at(25, 11), at(25, 12), "a", "none", 1.0),
        (1, at(26, 11), at(26, 12), "a", "a", 1.0),
        (2, at(20, 12), at(20, 13), "a", "a", 1.0),
        (2, at(20, 14), at(20, 14), "a", "a", 1.0),
        (2, at(20, 15), None, "a", "a", 1.0),
        (None, at(20, 14), at(20, 15), "a", "a", 1.0),
    ]
    schema = TRIP + ", pickup_h3_index string, dropoff_h3_index string, fare_amount double"
    lookup = spark.createDataFrame([("a", "A"), ("b", "B"), ("two", "A"), ("two", "C"), ("x", None), (None, "B")], "h3_index_hex string, zone string")
    got = {(r.from_zone, r.to_zone): (r.moves, r.median_minutes) for r in empty_moves(spark.createDataFrame(trips, schema), lookup).collect()}
    waited = 5 * 24 * 60.0
    assert got == {
        ("A", "B"): (1, 30.0),
        ("B", "B"): (1, 30.0),
        ("A", "A"): (2, (30 + waited) / 2),
        ("B", "A"): (1, 30.0),
        ("C", "A"): (1, waited),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trip_times_beat_the_median_and_rest_on_the_start(spark, folder, request):
    data = request.getfixturevalue("small_dir" if folder == "sf0.01" else "odd_dir")
    got = trip_time_estimates(spark, data).toPandas()
    assert np.isfinite(got.estimated_minutes).all() and (got.estimated_minutes > 0).all()
    if folder == "sf0.01":
        median = trip_time_estimates(spark, data, "2015-01-15 00:00:00").where("timestampadd(MICROSECOND, actual_minutes * 6e7, tpep_pickup_datetime) < '2015-02-08'")
        median = median.agg(F.median("actual_minutes")).first()[0]
        error, plain = ((got.actual_minutes - estimate).abs().mean() for estimate in (got.estimated_minutes, median))
        assert error < 0.8 * plain


def test_later_dropoffs_change_no_estimate(spark):
    trips = [(1, at(d, 8), at(d, 8, 10 + d), float(d % 4)) for d in range(1, 29)]
    changed = [(t, a, b if a < at(20) else at(30), m) for t, a, b, m in trips]
    schema = TRIP + ", trip_distance double"
    one, other = ([r.estimated_minutes for r in estimate_minutes(spark.createDataFrame(x, schema), "2015-01-20").orderBy("tpep_pickup_datetime").collect()] for x in (trips, changed))
    assert one == other and len(one) == 9
    none_before = estimate_minutes(spark.createDataFrame(trips, schema), "2015-01-01")
    assert {r.estimated_minutes for r in none_before.collect()} == {10.0}


def test_trips_are_released_once_enough_taxis_share_them(spark, tmp_path):
    def trips(taxis, pickup_zone, dropoff_zone, hour=8, borough="North"):
        return [(t, at(20, hour, i), pickup_zone, borough, dropoff_zone, "South", 2.5, 10.0) for i, t in enumerate(taxis)]

    rows = [
        *trips([1, 2, 3, 3, None], "a", "b"),  # three taxis
        *trips([1, 2], "a", "c"),  # two, and one more on the way from d
        *trips([2, 4], "d", "c"),
        *trips([5, 5, 5, None], "a", "b", hour=9),  # one taxi, many trips
        *trips([6], "a", "b", hour=8, borough="West"),
    ]
    schema = "taxi_id int, tpep_pickup_datetime timestamp_ntz, pickup_zone string, pickup_borough string, dropoff_zone string, dropoff_borough string, trip_distance double, fare_amount double"
    path = str(tmp_path / "released")
    withheld = write_release(spark.createDataFrame(rows, schema), path, min_taxis=3)
    written = spark.read.parquet(path)
    assert written.columns == ["pickup_hour", "pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough", "trip_distance", "fare_amount"]
    got = sorted(map(tuple, written.collect()), key=str)
    assert withheld == 5
    assert got == sorted([(at(20, 8), "a", "North", "b", "South", 3, 10.0)] * 5 + [(at(20, 8), None, "North", None, "South", 3, 10.0)] * 4, key=str)


@pytest.mark.parametrize("min_taxis", [2, 5])
def test_every_trip_is_released_or_counted_as_withheld(spark, small_dir, tmp_path, min_taxis):
    ws = working_set_in(spark, small_dir, ("taxi_id",))
    path = str(tmp_path / "released")
    withheld = write_release(ws, path, min_taxis)
    assert spark.read.parquet(path).count() + withheld == ws.count()
