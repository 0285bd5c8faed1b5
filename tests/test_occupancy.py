from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripwright.plans.maps import heatmap
from tripwright.plans.occupancy import demand, id_conflicts, rides_saved
from tripwright.sources.trips import TRIP_SCHEMA

TRIP = "taxi_id int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
few = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def at(hour=0, minute=0, day=20):
    return datetime(2015, 1, day, hour, minute)


def test_occupied_taxis_per_hour(spark):
    trips = [
        (1, at(8, 30), at(9)),  # free at nine sharp
        (1, at(8, 30), at(9)),  # repeated
        (1, at(8, 40), at(8, 50)),  # within the first
        (2, at(9), at(9, 15)),  # starts as the first ends
        (3, at(8, 45), at(11, 30)),  # occupied all through the hour of ten
        (4, at(12), at(12)),
        (4, at(13), None),
        (None, at(8), at(20)),
        (5, at(23, 30), at(0, 15, day=21)),
    ]
    got = {r.hour_start: (r.peak_taxis, r.taxi_hours) for r in demand(spark.createDataFrame(trips, TRIP)).collect()}
    assert got == {
        at(8): (2, 0.75),
        at(9): (2, 1.25),
        at(10): (1, 1.0),
        at(11): (1, 0.5),
        at(23): (1, 0.5),
        at(0, day=21): (1, 0.25),
    }


def test_no_trips_give_no_hours_and_no_conflicts(spark):
    none = spark.createDataFrame([], TRIP)
    assert demand(none).count() == 0 and id_conflicts(none).count() == 0


def test_overlapping_trips_of_one_id(spark):
    schema = TRIP + ", fare_amount double"
    trips = [
        (1, at(8), at(12), 1.0),
        (1, at(9), at(10), 1.0),
        (1, at(9), at(10), 1.0),  # exact repeat
        (1, at(10), at(11), 1.0),  # overlaps the long trip only
        (1, at(12), at(13), 1.0),  # starts as it ends
        (2, at(8), at(9), 1.0),
        (2, at(8), at(9), 2.0),  # another fare, so another trip
        (2, at(8), at(9), None),
        (3, at(8), at(9), 1.0),
        (3, at(8), at(9), 1.0),
        (3, at(9), at(10), 1.0),
        (None, at(8), at(9), 1.0),
        (None, at(8), at(9), 2.0),
    ]
    got = sorted(map(tuple, id_conflicts(spark.createDataFrame(trips, schema)).collect()))
    assert got == [(1, 4, 3, 2), (2, 3, 3, 3)]


def most_pairs(times: list[int], wait: int) -> int:
    """The largest number of pairs at most ``wait`` apart, by trying all of them."""
    if len(times) < 2:
        return 0
    first, rest = times[0], times[1:]
    joined = [1 + most_pairs(rest[:i] + rest[i + 1 :], wait) for i, t in enumerate(rest) if abs(t - first) <= wait]
    return max([most_pairs(rest, wait), *joined])


@few
@given(st.lists(st.lists(st.integers(0, 25), min_size=1, max_size=7), min_size=1, max_size=20))
def test_shared_rides_equal_the_best_of_all_pairings(spark, routes):
    rows = [(f"zone {i}", "b", at(23, 50) + timedelta(minutes=m)) for i, times in enumerate(routes) for m in times]
    trips = spark.createDataFrame(rows, "pickup_zone string, dropoff_zone string, tpep_pickup_datetime timestamp_ntz")
    got = {r.pickup_zone: (r.trips, r.saved_rides) for r in rides_saved(trips, 5).collect()}
    assert got == {f"zone {i}": (len(times), most_pairs(times, 5)) for i, times in enumerate(routes)}


def test_cells_count_at_every_zoom_level(spark):
    trips = [("892a100d2c3ffff", "892A100D2C3FFFF"), ("892a100d2d7ffff", None), ("", "8a2a100d2c3ffff"), ("nan", "892a100d2c3ffff\n")]
    schema = "pickup_h3_index string, dropoff_h3_index string"
    got = {(r.resolution, r.cell): (r.pickups, r.dropoffs) for r in heatmap(spark.createDataFrame(trips, schema)).collect()}
    assert {k: v for k, v in got.items() if k[0] == 9} == {(9, "892a100d2c3ffff"): (1, 1), (9, "892a100d2d7ffff"): (1, 0)}
    # The two differ in their last digit only.
    coarser = {r: v for (r, _), v in got.items() if r < 9}
    assert coarser == dict.fromkeys(range(9), (2, 1)) and len(got) == 11
    assert {(0, "802bfffffffffff"), (5, "852a100ffffffff"), (8, "882a100d2dfffff")} <= got.keys()


def test_conflicts_shuffle_each_trip_once(spark):
    trips = spark.createDataFrame([], TRIP_SCHEMA)
    assert id_conflicts(trips)._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 1
