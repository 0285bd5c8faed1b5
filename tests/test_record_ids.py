from collections import Counter, defaultdict

import pytest

from tripwright.plans import tables
from tripwright.plans.tables import keyed_trips, with_record_ids

SCHEMA = "taxi_id int, vendor_id int, trip_distance double, pickup_h3_index string, dropoff_h3_index string"
ROWS = [
    (1, None, 1.0, "ab", "c"),
    (None, 1, 1.0, "ab", "c"),
    (1, None, 1.0, "a", "bc"),
    (1, None, 1.0, "AB", "c"),
    (1, None, 1.0, None, "c"),
    (1, None, 1.0, "", "c"),
    (1, None, 1.0, "-", "c"),
    (1, None, 0.0, "ab", "c"),
    (1, None, float("nan"), "ab", "c"),
    (1, None, None, "ab", "c"),
    (11, None, 1.0, "ab", "c"),
]


def test_different_rows_have_different_ids(spark):
    rows = with_record_ids(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert len({r.trip_id for r in rows}) == len(ROWS) and {r.copy for r in rows} == {1}


def test_equal_rows_share_an_id_and_are_numbered(spark, monkeypatch):
    monkeypatch.setattr(tables, "COPIES", 3)
    again = ROWS[:1] * 7 + [(1, None, -0.0, "ab", "c"), (1, None, float("nan"), "ab", "c")]
    first = {r.trip_id for r in with_record_ids(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    copies = defaultdict(list)
    for r in with_record_ids(spark.createDataFrame(again + ROWS[::-1], SCHEMA).repartition(5)).collect():
        copies[r.trip_id].append(r.copy)
    assert copies.keys() == first
    assert all(sorted(c) == list(range(1, len(c) + 1)) for c in copies.values())
    assert sorted(map(len, copies.values()))[-3:] == [2, 2, 8]


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_the_written_table_keeps_every_row(spark, folder, request):
    data = request.getfixturevalue(folder)
    trips = spark.read.parquet(f"{data}/trip_records.parquet")
    got = keyed_trips(spark, data)
    assert got.columns == [*trips.columns, "trip_id", "copy"]
    rows = Counter(str(tuple(r)).replace("-0.0,", "0.0,") for r in trips.collect())
    assert Counter(str(tuple(r)) for r in got.select(*trips.columns).collect()) == rows
    assert got.select("trip_id").distinct().count() == len(rows)
    assert got.select("trip_id", "copy").distinct().count() == rows.total()


def test_records_are_counted_after_the_shuffle(spark):
    plan = with_record_ids(spark.createDataFrame(ROWS, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning") == 1
    assert "Aggregate" not in plan[plan.index("hashpartitioning") :]
