"""The batch report job: clean, erase, cap and geocode the trips, then publish
seven reports, each as one CSV file with a header in its own folder.

=========  ===========================================================
folder     report
=========  ===========================================================
insight_1  mean fare and trips per distance bin of the clean trips
insight_2  pickups per pickup zone
insight_3  pickups per pickup borough (column named ``zone``)
insight_4  mean fare and distance per dropoff zone
insight_5  dropoffs, mean fare and distance per dropoff borough
insight_6  top five dropoff zones of each pickup zone
insight_7  average trips per hour of day over the day span
=========  ===========================================================

The trips are read once, into a summary of a few thousand rows (see
``operators.summary``) that is written to the shared job area. The reports roll it up.
They are checked against one another and against totals from the same reading; a
failed check stops the job before anything is published.

Published reports can be restated without some taxis: their trips alone are summed
up and taken out of the summary that the reports came from.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators.summary import reports_of, trip_summary, without
from tripwright.plans.pipeline import (
    CleaningRules,
    TripFrames,
    broadcast_decisions,
    clean_trips,
    in_period_with_distance,
)
from tripwright.sources.csv import read_csv_typed, write_csv_files, write_single_csv
from tripwright.sources.erasure import erasure_ids, rejected_erasure_requests
from tripwright.sources.files import TripInputs
from tripwright.sources.storage import new_job_folder
from tripwright.sources.zones import zone_lookup

# Folder name and CSV schema of each published report, in publishing order.
REPORT_SCHEMAS = {
    "insight_1": "trip_distance int, average_total_fare double, number_of_trips bigint",
    "insight_2": "zone string, number_of_pickups bigint",
    "insight_3": "zone string, number_of_pickups bigint",
    "insight_4": "zone string, average_total_fare double, average_trip_distance double",
    "insight_5": "borough string, number_of_dropoffs bigint, average_total_fare double, average_trip_distance double",
    "insight_6": "pickup_zone string, dropoff_zone string, number_of_dropoffs bigint, rank int",
    "insight_7": "hour_of_day string, average_trips double",
}

CHECKS = [
    "pickup_zones_total",
    "pickup_boroughs_total",
    "dropoff_boroughs_total",
    "routes_total",
    "hourly_total",
    "fare_bins_total",
    "no_erased_ids",
]


class ReportCheckFailed(RuntimeError):
    """A consistency check failed, so the reports were not published."""


def _metric(df: DataFrame, name: str, value) -> DataFrame:
    return df.agg(value.cast("double").alias("value")).select(F.lit(name).alias("metric"), "value")


def clean_trip_figures(summary: DataFrame) -> dict[str, int]:
    """Three numbers about the clean trips: ``clean_rows``, ``erased_rows`` (those that
    still carry an erasure id) and ``working_rows``, the size of the working set as the
    labels of each trip's two cells give it."""
    row = summary.where(F.col("part") == "totals").first()
    names = {"clean_rows": "trips", "erased_rows": "erased_trips", "working_rows": "labelled_trips"}
    return {name: int(row[column]) if row else 0 for name, column in names.items()}


def consistency_checks(
    figures: dict[str, int],
    reports: dict[str, DataFrame],
    routes: DataFrame,
    days: DataFrame,
) -> DataFrame:
    """One row per check: ``check, passed``.

    ``figures`` holds the three numbers of ``clean_trip_figures``. Each report
    total is a one-row aggregate; they are stacked as (metric, value) rows and
    pivoted into one row, so the checks need no join.
    """
    metrics = [
        _metric(reports["insight_1"], "fare_bins", F.sum("number_of_trips")),
        _metric(reports["insight_2"], "pickup_zones", F.sum("number_of_pickups")),
        _metric(reports["insight_3"], "pickup_boroughs", F.sum("number_of_pickups")),
        _metric(reports["insight_5"], "dropoff_boroughs", F.sum("number_of_dropoffs")),
        _metric(routes, "routes", F.sum("number_of_dropoffs")),
        _metric(reports["insight_7"], "hourly", F.sum("average_trips")),
        _metric(days, "days", F.max("days")),
    ]
    stacked = functools.reduce(DataFrame.unionByName, metrics)
    names = ["fare_bins", "pickup_zones", "pickup_boroughs", "dropoff_boroughs", "routes", "hourly", "days"]
    row = stacked.groupBy().pivot("metric", names).agg(F.first("value"))
    w = F.lit(float(figures["working_rows"]))

    def same(name: str):
        return F.coalesce(F.col(name), F.lit(0.0)) == w

    hourly_total = F.coalesce(F.col("hourly") * F.col("days"), F.lit(0.0))
    checks = {
        "pickup_zones_total": same("pickup_zones"),
        "pickup_boroughs_total": same("pickup_boroughs"),
        "dropoff_boroughs_total": same("dropoff_boroughs"),
        "routes_total": same("routes"),
        "hourly_total": F.abs(hourly_total - w) <= F.lit(1e-9) * F.greatest(F.abs(w), F.lit(1.0)),
        "fare_bins_total": F.coalesce(F.col("fare_bins"), F.lit(0.0)) == F.lit(float(figures["clean_rows"])),
        "no_erased_ids": F.lit(figures["erased_rows"] == 0),
    }
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("check"), F.coalesce(cond, F.lit(False)).alias("passed"))
                    for name, cond in checks.items()
                ]
            )
        ).alias("c")
    ).select("c.check", "c.passed")


def run_side_by_side(tasks: dict[str, Callable[[], None]], max_parallel: int = 8) -> None:
    """Run independent Spark actions from several driver threads at once.

    Each report write is a small job; submitting them together lets the
    scheduler run them side by side instead of one after another. The first
    failure is raised after all tasks have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tasks)))) as pool:
        futures = [pool.submit(task) for task in tasks.values()]
    for future in futures:
        future.result()


def summarise(spark: SparkSession, frames: TripFrames, rules: CleaningRules) -> DataFrame:
    """The summary of the clean trips, written to the shared job area."""
    ids_small, lookup_small = broadcast_decisions(frames, rules)
    clean = clean_trips(frames.trips, frames.erasure_requests, rules, ids_small)
    ids = erasure_ids(frames.erasure_requests)
    return _stored(spark, trip_summary(clean, zone_lookup(frames.zone_cells), ids, rules.cap, False, lookup_small, ids_small))


def _stored(spark: SparkSession, summary: DataFrame) -> DataFrame:
    path = new_job_folder(spark, "trip_summary")
    summary.write.parquet(path)
    return spark.read.schema(summary.schema).parquet(path)


def checks_for(summary: DataFrame, reports: dict[str, DataFrame]) -> DataFrame:
    """The consistency checks of the reports that come from ``summary``."""
    routes = summary.where(F.col("part") == "routes").select(F.col("trips").alias("number_of_dropoffs"))
    hours = summary.where(F.col("part") == "hours")
    days = hours.agg((F.datediff(F.max("pickup_date"), F.min("pickup_date")) + 1).alias("days"))
    return consistency_checks(clean_trip_figures(summary), reports, routes, days)


def publish(summary: DataFrame, output_base: str, k: int = 5, verify: bool = True) -> None:
    """Check the reports that come from ``summary`` and replace the seven folders under ``output_base``."""
    reports = reports_of(summary, k)
    if verify:
        names = [r["check"] for r in checks_for(summary, reports).where(~F.col("passed")).collect()]
        if names:
            raise ReportCheckFailed("reports not published; failed checks: " + ", ".join(names))
    base = output_base.rstrip("/")
    run_side_by_side({name: functools.partial(write_single_csv, report, f"{base}/{name}") for name, report in reports.items()})


def published(spark: SparkSession, output_base: str) -> dict[str, DataFrame]:
    """The seven reports as read back from their folders."""
    return {name: read_csv_typed(spark, f"{output_base.rstrip('/')}/{name}", schema) for name, schema in REPORT_SCHEMAS.items()}


def report_figures(reports: dict[str, DataFrame]) -> DataFrame:
    """Every number in the reports: ``report, label, dropoff_zone, figure, value``.

    ``label`` is a line's first column as text. ``dropoff_zone`` tells the lines of
    the top destinations apart and is NULL elsewhere.
    """
    found = []
    for name, report in reports.items():
        keys = [c for c in report.columns if c == "dropoff_zone"]
        figures = [c for c in report.columns[1:] if c not in keys]
        found.append(
            report.select(
                F.lit(name).alias("report"),
                F.col(report.columns[0]).cast("string").alias("label"),
                (F.col(keys[0]) if keys else F.lit(None).cast("string")).alias("dropoff_zone"),
                F.explode(F.array(*[F.struct(F.lit(c).alias("figure"), F.col(c).cast("double").alias("value")) for c in figures])).alias("_f"),
            ).select("report", "label", "dropoff_zone", "_f.*")
        )
    return functools.reduce(DataFrame.unionByName, found)


def run_report_job(
    spark: SparkSession,
    inputs: TripInputs,
    output_base: str,
    rules: CleaningRules = CleaningRules(),
    k: int = 5,
    verify: bool = True,
    quarantine: str | None = None,
) -> DataFrame:
    """Run the job and return ``report, rows``: data lines read back from each file.

    Every report folder under ``output_base`` is replaced whole, so a rerun, also
    after a stopped or failed run, leaves no file of an older run. With no trips,
    every file still holds its header and ``rows`` is 0. Erasure requests whose taxi id
    can't be read are written with a reason to ``quarantine``, if given.
    """
    frames = TripFrames.read(spark, inputs)
    if quarantine:
        rejected_erasure_requests(frames.erasure_requests).write.mode("overwrite").parquet(quarantine)
    publish(summarise(spark, frames, rules), output_base, k, verify)
    counts = [
        report.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        for name, report in published(spark, output_base).items()
    ]
    return functools.reduce(DataFrame.unionByName, counts)


def changed_figures(before: DataFrame, after: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """The figures that differ between two versions of the reports, with both values.

    Averages differ if they are more than ``tolerance`` apart, relative to the
    larger; counts and ranks if they are unequal. A line that only one version has
    gives each of its figures with NULL on the other side, unless that figure is NULL.
    """
    keys = ["report", "label", "dropoff_zone", "figure"]
    both = before.withColumn("_side", F.lit("before")).unionByName(after.withColumn("_side", F.lit("after")))
    lines = both.groupBy(*keys).agg(*[F.max(F.when(F.col("_side") == side, F.col("value"))).alias(side) for side in ("before", "after")])
    x, y = F.col("before"), F.col("after")
    allowed = F.when(F.col("figure").startswith("average"), tolerance * F.greatest(F.abs(x), F.abs(y))).otherwise(0.0)
    same = x.eqNullSafe(y) | F.coalesce(F.abs(x - y) <= allowed, F.lit(False))
    return lines.where(~same)


def withdraw_taxis(
    spark: SparkSession, inputs: TripInputs, output_base: str, rules: CleaningRules = CleaningRules(), k: int = 5
) -> DataFrame:
    """Publish the reports without regard to erasure requests, then again without the taxis that asked.

    The second version comes from the first one's summary: only the trips of those
    taxis are read again, and taken out of its sums. Returns every figure that
    changes (see ``changed_figures``).
    """
    frames = TripFrames.read(spark, inputs)
    ids_small, lookup_small = broadcast_decisions(frames, rules)
    ids, lookup = erasure_ids(frames.erasure_requests), zone_lookup(frames.zone_cells)
    everything = in_period_with_distance(frames.trips, rules)
    nobody = ids.limit(0)
    first = _stored(spark, trip_summary(everything, lookup, nobody, rules.cap, True, lookup_small))
    publish(first, output_base, k)
    before = _kept(spark, report_figures(published(spark, output_base)))

    theirs = everything.join(F.broadcast(ids) if ids_small else ids, "taxi_id", "left_semi")
    second = _stored(spark, without(first, trip_summary(theirs, lookup, nobody, rules.cap, True, lookup_small)))
    publish(second, output_base, k)
    return changed_figures(before, report_figures(published(spark, output_base)))


def _kept(spark: SparkSession, figures: DataFrame) -> DataFrame:
    """Figures of a version that is about to be replaced, in a table of their own."""
    path = new_job_folder(spark, "replaced_figures")
    figures.write.parquet(path)
    return spark.read.schema(figures.schema).parquet(path)


def report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report job over the inputs in ``data_dir``, publishing into a new
    folder of the shared job area."""
    return run_report_job(spark, TripInputs.in_folder(data_dir), new_job_folder(spark, "reports"))


def report_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job's pre-publication checks as a table: ``check, passed``."""
    frames = TripFrames.read(spark, TripInputs.in_folder(data_dir))
    summary = summarise(spark, frames, CleaningRules())
    return checks_for(summary, reports_of(summary))


def restate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published figure that changes when the trips of forgotten taxis are withdrawn."""
    return withdraw_taxis(spark, TripInputs.in_folder(data_dir), new_job_folder(spark, "restated_reports"))


def report_job_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """All figures of the report job, run on comma-separated copies of the requests and the lookup."""
    inputs, folder = TripInputs.in_folder(data_dir), new_job_folder(spark, "reports_from_csv")
    frames = TripFrames.read(spark, inputs)
    files = TripInputs(inputs.trips, f"{folder}/erasure.csv", f"{folder}/zones.csv")
    write_csv_files(frames.erasure_requests.select("taxi_id"), files.erasure_requests)
    write_csv_files(frames.zone_cells.select("h3_index", "zone", "borough"), files.zone_cells)
    run_report_job(spark, files, f"{folder}/reports", quarantine=f"{folder}/unreadable_requests")
    return report_figures(published(spark, f"{folder}/reports"))
