"""Data-quality operators on small hand-built tables with odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from tripwright.operators.quality import zone_lookup_problems
from tripwright.plans.quality import funnel_counts
from tripwright.sources.erasure import rejected_erasure_requests


def test_lookup_problems_follow_their_precedence(spark):
    cells = spark.createDataFrame(
        [
            (None, "Z", "B"),  # no cell
            (1, "A", "Central"), (1, "A", "North"),  # same cell, other borough
            (2, "B", "Central"), (2, "B", "Central"),  # exact copies
            (3, None, "Central"),  # missing zone
            (4, "D", None), (4, "D", None),  # copies with a missing borough
            (5, "E", "Central"),  # clean
            (6, "F ", "Central"), (6, "F", "Central"),  # differ by a trailing space
        ],
        "h3_index long, zone string, borough string",
    )
    got = sorted((r.h3_index if r.h3_index is not None else -1, r.zone or "", r.problem) for r in zone_lookup_problems(cells).collect())
    assert got == [
        (-1, "Z", "null_cell"),
        (1, "A", "conflicting_cell"), (1, "A", "conflicting_cell"),
        (2, "B", "duplicate_cell"), (2, "B", "duplicate_cell"),
        (3, "", "null_label"),
        (4, "D", "duplicate_cell"), (4, "D", "duplicate_cell"),
        (6, "F", "conflicting_cell"), (6, "F ", "conflicting_cell"),
    ]


def test_quarantine_reasons(spark):
    t = dt.datetime(2015, 1, 2)
    # Made-up submitted ids.
    rows = [(1, None, t), (2, " \t", t), (3, "99999999999", t), (4, "-2147483649", t), (5, "12a", t), (6, " 42 ", t), (7, "+", t)]
    requests = spark.createDataFrame(rows, "request_id long, taxi_id string, requested_at timestamp_ntz")
    got = sorted((r.request_id, r.reason) for r in rejected_erasure_requests(requests).collect())
    assert got == [(1, "missing"), (2, "missing"), (3, "out_of_range"), (4, "out_of_range"), (5, "malformed"), (7, "malformed")]


def test_funnel_counts_geocoding_multiplicities(spark):
    t = dt.datetime(2015, 1, 20)
    trips = spark.createDataFrame(
        [
            (1, t, 1.0, "a", "b"),  # both cells listed once, labelled
            (2, t, 1.0, "b", "b"),  # cell b listed twice: 2 x 2 rows
            (3, t, 1.0, "c", "a"),  # c listed with a missing zone
            (4, t, 70.0, "a", "a"),  # over the cap
            (5, t, 0.0, "a", "a"),  # no distance
            (6, dt.datetime(2014, 1, 1), 1.0, "a", "a"),  # out of period
            (7, t, 1.0, "a", "a"),  # erased
            (None, t, 1.0, "zz", "a"),  # unknown cell, never erased
        ],
        "taxi_id int, tpep_pickup_datetime timestamp_ntz, trip_distance double, pickup_h3_index string, dropoff_h3_index string",
    )
    requests = spark.createDataFrame([(1, "7", t)], "request_id long, taxi_id string, requested_at timestamp_ntz")
    cells = spark.createDataFrame(
        [(0xA, "ZA", "B1"), (0xB, "ZB", "B1"), (0xB, "ZB2", "B2"), (0xC, None, "B1")],
        "h3_index long, zone string, borough string",
    )
    got = [tuple(r) for r in funnel_counts(trips, requests, cells).orderBy("step").collect()]
    assert got == [
        (1, "input", 8), (2, "time_range", 7), (3, "positive_distance", 6), (4, "not_erased", 5),
        (5, "distance_cap", 4), (6, "geocoded", 1 * 2 + 2 * 2 + 1 + 1), (7, "fully_labelled", 2 + 4),
    ]
