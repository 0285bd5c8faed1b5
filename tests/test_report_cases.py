"""The report functions and the edge cases of the cleaning rules on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripwright.functions.columns import cell_to_hex, distance_bin, hour_of_day, parse_int_id
from tripwright.operators import reports as R
from tripwright.operators.erasure import erase_taxis
from tripwright.operators.filters import (
    distance_outliers,
    filter_distance_cap,
    filter_fully_geocoded,
    filter_positive_distance,
    filter_time_range,
)
from tripwright.operators.geocode import geocode_trips
from tripwright.sources.zones import zone_lookup

from conftest import same_rows


def test_dropoffs_by_borough(spark):
    rows = [("Harbour", 12.5, 3.0), ("Harbour", None, 5.0), ("Hill", -4.0, 0.5), ("Hill", 10.0, 1.5), ("Hill", 0.0, None), (None, 7.0, 2.0)]
    trips = spark.createDataFrame(rows, "dropoff_borough string, fare_amount double, trip_distance double")
    got = [tuple(r) for r in R.dropoffs_by_borough(trips).collect()]
    assert same_rows(got, [("Harbour", 2, 12.5, 4.0), ("Hill", 3, 2.0, 1.0), (None, 1, 7.0, 2.0)])


def test_top_destinations_keep_five_and_break_ties_by_name(spark):
    visits = {("Pier", f"Stop {n}"): 1 for n in range(9, 0, -1)} | {("Pier", "Zoo"): 4, ("Mill", "Pier"): 2}
    trips = spark.createDataFrame([pair for pair, n in visits.items() for _ in range(n)], "pickup_zone string, dropoff_zone string")
    got = {(r[0], r[3]): (r[1], r[2]) for r in map(tuple, R.top_destinations(trips).collect())}
    assert got == {("Pier", 1): ("Zoo", 4), ("Mill", 1): ("Pier", 2)} | {("Pier", k + 1): (f"Stop {k}", 1) for k in range(1, 5)}


def test_hourly_average_counts_days_without_trips(spark):
    pickups = [(f"2015-02-{day:02d} {hour:02d}:59:59",) for day, hour in [(1, 23), (10, 23), (10, 6), (5, 23), (5, 23), (10, 0)]]
    trips = spark.createDataFrame(pickups, "tpep_pickup_datetime string")
    assert R.day_span(trips).first()["days"] == 10
    assert {tuple(r) for r in R.trips_per_hour(trips).collect()} == {("23", 0.4), ("06", 0.1), ("00", 0.1)}


def test_no_trips_give_no_hourly_rows_and_null_span(spark):
    df = spark.createDataFrame([], "tpep_pickup_datetime timestamp_ntz")
    assert R.trips_per_hour(df).count() == 0
    assert R.day_span(df).first()["days"] is None


def _trips(spark, rows):
    schema = (
        "taxi_id int, tpep_pickup_datetime timestamp_ntz, trip_distance double, fare_amount double, "
        "pickup_h3_index string, dropoff_h3_index string"
    )
    return spark.createDataFrame(rows, schema)


def test_time_range_keeps_both_bounds(spark):
    t = dt.datetime
    df = _trips(spark, [
        (1, t(2015, 1, 15), 1.0, 5.0, "a", "a"),
        (2, t(2015, 2, 15), 1.0, 5.0, "a", "a"),
        (3, t(2015, 2, 15, 0, 0, 1), 1.0, 5.0, "a", "a"),
        (4, t(2015, 1, 14, 23, 59, 59), 1.0, 5.0, "a", "a"),
        (5, None, 1.0, 5.0, "a", "a"),
    ])
    assert sorted(r.taxi_id for r in filter_time_range(df).collect()) == [1, 2]


def test_distance_rules(spark):
    t = dt.datetime(2015, 1, 20)
    dists = [-1.0, 0.0, None, 0.01, 65.0, 65.01, float("nan"), 100.0]
    df = _trips(spark, [(i, t, d, 5.0, "a", "a") for i, d in enumerate(dists)])
    positive = filter_positive_distance(df)
    kept = sorted(r.taxi_id for r in positive.collect())
    assert kept == [3, 4, 5, 6, 7]  # 0.01, 65, 65.01, NaN, 100
    capped = sorted(r.taxi_id for r in filter_distance_cap(positive).collect())
    assert capped == [3, 4]
    assert sorted(r.taxi_id for r in distance_outliers(positive).collect()) == [5, 6, 7]
    # The cap alone keeps zero and negative distances, but not NULL or NaN.
    assert sorted(r.taxi_id for r in filter_distance_cap(df).collect()) == [0, 1, 3, 4]


def test_distance_bins_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(x,) for x in [0.49, 0.5, 2.5, 64.5, 65.5, 3e9, float("nan"), float("inf")]], "d double")
    assert [r.b for r in df.select(distance_bin("d").alias("b")).collect()] == [0, 1, 3, 65, 66, None, None, None]


def test_fare_bins_count_null_fares_but_leave_them_out_of_the_mean(spark):
    t = dt.datetime(2015, 1, 20)
    df = _trips(spark, [(1, t, 1.2, 10.0, "a", "a"), (2, t, 0.9, None, "a", "a"), (3, t, 5.0, None, "a", "a")])
    got = sorted(tuple(r) for r in R.fare_by_distance(df).collect())
    assert got == [(1, 10.0, 2), (5, None, 1)]


def test_cell_keys_and_hours(spark):
    df = spark.createDataFrame([(617733122422996991, "2015-01-01 07:05:00"), (None, "2015-01-01 23:59:59"), (-1, "2015-01-01 00:00:00")], "h long, ts string")
    got = df.select(cell_to_hex("h").alias("x"), hour_of_day("ts").alias("hh")).collect()
    assert [(r.x, r.hh) for r in got] == [("892a1008003ffff", "07"), (None, "23"), ("ffffffffffffffff", "00")]


def test_erasure_id_parsing(spark):
    # Made-up submitted ids covering blanks, signs, junk and range limits.
    texts = [" 42 ", "+7", "\t-3\r\n", "007", "", None, "abc", "12a", "1e3", "42.0", "4 2",
             "１２", "3000000000", "2147483647", "-2147483648", "2147483648"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_int_id("t").alias("v")).collect()]
    assert got == [42, 7, -3, 7, None, None, None, None, None, None, None, None, None,
                   2147483647, -2147483648, None]


def test_erasure_keeps_null_taxis_and_ignores_null_ids(spark):
    t = dt.datetime(2015, 1, 20)
    trips = _trips(spark, [(1, t, 1.0, 5.0, "a", "a"), (2, t, 1.0, 5.0, "a", "a"), (None, t, 1.0, 5.0, "a", "a")])
    ids = spark.createDataFrame([(1,), (1,), (None,)], "taxi_id int")
    assert sorted((r.taxi_id for r in erase_taxis(trips, ids).collect()), key=lambda x: (x is None, x)) == [2, None]


def test_geocoding_matches_exact_text_and_repeats_listed_cells(spark):
    t = dt.datetime(2015, 1, 20)
    cells = spark.createDataFrame(
        [(0x892A1008003FFFF, "Zone A", "Central"), (0x892A1008007FFFF, "Zone B", "North"),
         (0x892A1008007FFFF, "Zone B2", "North"), (None, "Nowhere", "None")],
        "h3_index long, zone string, borough string",
    )
    trips = _trips(spark, [
        (1, t, 1.0, 5.0, "892a1008003ffff", "892a1008003ffff"),
        (2, t, 1.0, 5.0, "892A1008003FFFF", "892a1008003ffff"),  # upper case never matches
        (3, t, 1.0, 5.0, "892a1008003ffff", "892a1008007ffff"),  # listed twice at the dropoff
        (4, t, 1.0, 5.0, None, "892a1008003ffff"),
    ])
    labelled = geocode_trips(trips, zone_lookup(cells))
    by_taxi = {}
    for r in labelled.collect():
        by_taxi.setdefault(r.taxi_id, []).append((r.pickup_zone, r.dropoff_zone))
    assert by_taxi[1] == [("Zone A", "Zone A")]
    assert by_taxi[2] == [(None, "Zone A")]
    assert sorted(by_taxi[3]) == [("Zone A", "Zone B"), ("Zone A", "Zone B2")]
    assert by_taxi[4] == [(None, "Zone A")]
    assert sorted(r.taxi_id for r in filter_fully_geocoded(labelled).collect()) == [1, 3, 3]


def test_weekday_hour_average_divides_by_weekday_occurrences(spark):
    # 2015-01-19 is a Monday; the span 19 Jan to 2 Feb holds three Mondays.
    df = spark.createDataFrame(
        [("2015-01-19 08:00:00",), ("2015-01-26 08:30:00",), ("2015-02-02 09:00:00",), ("2015-01-20 08:00:00",)],
        "tpep_pickup_datetime string",
    )
    got = sorted(tuple(r) for r in R.trips_per_weekday_hour(df).collect())
    assert got == [(1, "08", 2 / 3), (1, "09", 1 / 3), (2, "08", 0.5)]


@pytest.mark.parametrize("min_price,expected", [(2.0, 2), (0.5, None)])
def test_suggest_distance_cap(spark, min_price, expected):
    bins = spark.createDataFrame(
        [(None, 50.0, 9), (0, 5.0, 9), (1, 6.0, 9), (2, 9.0, 9), (3, 3.0, 9), (4, 1.0, 2)],
        "trip_distance int, average_total_fare double, number_of_trips long",
    )
    priced = R.price_per_mile(bins)
    assert priced.where(F.col("trip_distance") == 0).first()["price_per_mile"] is None
    assert R.suggest_distance_cap(priced, min_price).first()["cap"] == expected


def test_long_trip_counts_in_insight_one_only(spark):
    from tripwright.plans.pipeline import clean_trips, working_set

    t = dt.datetime(2015, 1, 20, 9)
    trips = _trips(spark, [(1, t, 100.0, 250.0, "892a1008003ffff", "892a1008003ffff"),
                           (2, t, 2.0, 9.0, "892a1008003ffff", "892a1008003ffff")])
    requests = spark.createDataFrame([(1, "999", dt.datetime(2015, 1, 1))], "request_id long, taxi_id string, requested_at timestamp_ntz")
    cells = spark.createDataFrame([(0x892A1008003FFFF, "Zone A", "Central")], "h3_index long, zone string, borough string")
    clean = clean_trips(trips, requests)
    assert sorted(r.trip_distance for r in R.fare_by_distance(clean).collect()) == [2, 100]
    ws = working_set(clean, cells)
    assert [r.number_of_pickups for r in R.pickups_by_zone(ws).collect()] == [1]
    assert [r.number_of_dropoffs for r in R.route_counts(ws).collect()] == [1]


def test_typed_csv_read_is_permissive_or_strict(spark, tmp_path):
    path = str(tmp_path / "ids.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("taxi_id\n7\nabc\n3000000000\n")
    from tripwright.sources.csv import read_csv_typed

    got = [r.taxi_id for r in read_csv_typed(spark, path, "taxi_id int").collect()]
    assert got == [7, None, None]
    with pytest.raises(Exception):
        read_csv_typed(spark, path, "taxi_id int", mode="FAILFAST").collect()
