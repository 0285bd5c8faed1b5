"""The summary that all reports come from, and reports restated without some taxis."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import same_rows
from tripwright.operators.summary import reports_of
from tripwright.plans import report_job as J
from tripwright.plans import reports
from tripwright.plans.pipeline import CleaningRules, load
from tripwright.sources.files import TripInputs

CELLS = [(10, "Park", "North"), (11, "Pier", "South"), (12, "Mill", "North"), (12, "Mill", "South"), (13, None, "South")]


@pytest.fixture(scope="module")
def inputs(spark):
    """Five hand-made trips of three taxis; taxi 7 asked to be forgotten."""
    folder = tempfile.mkdtemp(prefix="restate-")

    def trip(taxi, day, hour, distance, fare, start, end):
        return (taxi, datetime(2015, 1, day, hour), distance, fare, f"{start:x}", f"{end:x}")

    trips = [
        trip(7, 20, 8, 2.0, 10.0, 10, 11),
        trip(8, 21, 8, 2.2, 12.5, 10, 11),
        trip(8, 21, 9, 3.0, None, 10, 12),  # one cell listed twice: two lines by place, one in the bins
        trip(7, 25, 23, 70.0, 200.0, 10, 11),  # beyond the cap
        trip(9, 22, 9, 1.0, 5.0, 10, 13),  # no zone at the end
        trip(7, 26, 10, 5.0, 20.0, 11, 11),
    ]
    source = load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).trips
    made = spark.createDataFrame(
        trips,
        "taxi_id int, tpep_pickup_datetime timestamp_ntz, trip_distance double, fare_amount double, pickup_h3_index string, dropoff_h3_index string",
    )
    columns = [F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in source.schema]
    made.select(columns).write.parquet(f"{folder}/trip_records.parquet")
    spark.createDataFrame([(1, " 7", datetime(2015, 2, 1)), (2, "99", datetime(2015, 2, 2))], "request_id long, taxi_id string, requested_at timestamp_ntz").write.parquet(f"{folder}/erasure_requests.parquet")
    spark.createDataFrame(CELLS, "h3_index long, zone string, borough string").write.parquet(f"{folder}/zone_cells.parquet")
    return folder


def test_changed_figures_of_hand_made_trips(spark, inputs):
    changed = {(r.report, r.label, r.dropoff_zone, r.figure): (r.before, r.after) for r in J.restate_reports(spark, inputs).collect()}
    assert changed == {
        ("insight_1", "2", None, "average_total_fare"): (11.25, 12.5),
        ("insight_1", "2", None, "number_of_trips"): (2.0, 1.0),
        ("insight_1", "70", None, "average_total_fare"): (200.0, None),
        ("insight_1", "70", None, "number_of_trips"): (1.0, None),
        ("insight_1", "5", None, "average_total_fare"): (20.0, None),
        ("insight_1", "5", None, "number_of_trips"): (1.0, None),
        ("insight_2", "Park", None, "number_of_pickups"): (4.0, 3.0),
        ("insight_2", "Pier", None, "number_of_pickups"): (1.0, None),
        ("insight_3", "North", None, "number_of_pickups"): (4.0, 3.0),
        ("insight_3", "South", None, "number_of_pickups"): (1.0, None),
        ("insight_4", "Pier", None, "average_total_fare"): (42.5 / 3, 12.5),
        ("insight_4", "Pier", None, "average_trip_distance"): (pytest.approx(9.2 / 3), 2.2),
        ("insight_5", "South", None, "number_of_dropoffs"): (4.0, 2.0),
        ("insight_5", "South", None, "average_total_fare"): (42.5 / 3, 12.5),
        ("insight_5", "South", None, "average_trip_distance"): (pytest.approx(12.2 / 4), pytest.approx(2.6)),
        ("insight_6", "Park", "Pier", "number_of_dropoffs"): (2.0, 1.0),
        ("insight_6", "Pier", "Pier", "number_of_dropoffs"): (1.0, None),
        ("insight_6", "Pier", "Pier", "rank"): (1.0, None),
        ("insight_7", "08", None, "average_trips"): (2 / 7, 1.0),
        ("insight_7", "09", None, "average_trips"): (2 / 7, 2.0),
        ("insight_7", "10", None, "average_trips"): (1 / 7, None),
    }


def test_reports_of_one_reading_equal_the_single_reports(spark, small_dir):
    found = reports_of(J.summarise(spark, load(spark, small_dir), CleaningRules()))
    singles = [reports.fare_by_distance, reports.pickups_by_zone, reports.pickups_by_borough, reports.dropoffs_by_zone, reports.dropoffs_by_borough, reports.top_destinations, reports.trips_per_hour]
    for (name, report), single in zip(found.items(), singles):
        expected = single(spark, small_dir)
        assert report.columns == expected.columns, name
        assert same_rows([tuple(r) for r in report.collect()], [tuple(r) for r in expected.collect()]), name


def test_the_trips_are_scanned_once(spark, small_dir, monkeypatch):
    plans = []
    stored = J._stored
    monkeypatch.setattr(J, "_stored", lambda s, summary: plans.append(summary._jdf.queryExecution().optimizedPlan().toString()) or stored(s, summary))
    J.summarise(spark, load(spark, small_dir), CleaningRules())
    assert len(plans) == 1 and plans[0].count("tpep_pickup_datetime#") > 0
    assert sum("Relation" in line and "trip_distance" in line for line in plans[0].splitlines()) == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restated_reports_equal_the_report_job(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    inputs, base = TripInputs.in_folder(data), tempfile.mkdtemp(prefix="restated-")
    changed = J.withdraw_taxis(spark, inputs, f"{base}/a").collect()
    J.run_report_job(spark, inputs, f"{base}/b")
    after, expected = ([tuple(r) for r in J.report_figures(J.published(spark, f"{base}/{side}")).collect()] for side in "ab")
    assert same_rows(after, expected)
    assert changed and all(r.before != r.after for r in changed)


def test_figures_from_csv_inputs_equal_those_of_the_tables(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="figures-")
    J.run_report_job(spark, TripInputs.in_folder(odd_dir), base)
    expected = J.report_figures(J.published(spark, base))
    assert same_rows([tuple(r) for r in J.report_job_from_csv(spark, odd_dir).collect()], [tuple(r) for r in expected.collect()])
