"""The cleaning pipeline: clean trips and the geocoded working set.

::

    trips ── time range ── distance > 0 ── erase listed taxis ──┬── fare_by_distance
    erasure requests ── parse ids ──────────┘                   │
                                                         distance <= cap
    zone cells ── hex key ─────────────── pickup join, dropoff join
                                                                │
                                         fully labelled ── working set ── reports
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators.erasure import erase_taxis
from tripwright.operators.filters import (
    DISTANCE_CAP,
    GEO_LABELS,
    REPORT_END,
    REPORT_START,
    filter_distance_cap,
    filter_fully_geocoded,
    filter_positive_distance,
    filter_time_range,
)
from tripwright.operators.geocode import geocode_trips
from tripwright.operators.joins import DEFAULT_BROADCAST_ROWS, have_at_most
from tripwright.sources.erasure import erasure_id_keys, read_erasure_requests
from tripwright.sources.files import TripInputs
from tripwright.sources.trips import read_trips
from tripwright.sources.zones import read_zone_cells, zone_lookup

# Columns of the working set, in report order.
WORKING_SET_COLUMNS = [
    "pickup_zone",
    "pickup_borough",
    "dropoff_zone",
    "fare_amount",
    "trip_distance",
    "dropoff_borough",
    "tpep_pickup_datetime",
]


@dataclass(frozen=True)
class CleaningRules:
    """Parameters of the cleaning steps; the defaults are the report's."""

    start: str = REPORT_START
    end: str = REPORT_END
    cap: float = DISTANCE_CAP
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS


class TripFrames:
    """The three raw inputs as lazy DataFrames.

    Each table is opened (its files listed and footers read) on first use, so a
    query that needs only the trips never touches the other two.
    """

    def __init__(self, spark: SparkSession, inputs: TripInputs):
        self._spark = spark
        self._inputs = inputs

    @classmethod
    def read(cls, spark: SparkSession, inputs: TripInputs) -> "TripFrames":
        return cls(spark, inputs)

    @cached_property
    def trips(self) -> DataFrame:
        return read_trips(self._spark, self._inputs.trips)

    @cached_property
    def erasure_requests(self) -> DataFrame:
        return read_erasure_requests(self._spark, self._inputs.erasure_requests)

    @cached_property
    def zone_cells(self) -> DataFrame:
        return read_zone_cells(self._spark, self._inputs.zone_cells)


def load(spark: SparkSession, data_dir: str) -> TripFrames:
    """Read the three inputs laid out side by side in ``data_dir``."""
    return TripFrames.read(spark, TripInputs.in_folder(data_dir))


def in_period_with_distance(trips: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """The two row filters of cleaning: report period and positive distance."""
    return filter_positive_distance(filter_time_range(trips, rules.start, rules.end))


def clean_trips(
    trips: DataFrame,
    erasure_requests: DataFrame,
    rules: CleaningRules = CleaningRules(),
    broadcast_ids: bool | None = None,
) -> DataFrame:
    """Trips in the period with a positive distance, minus erased taxis.

    The filters run before the anti join, so they reach the Parquet scan.
    """
    return erase_taxis(
        in_period_with_distance(trips, rules),
        erasure_id_keys(erasure_requests),
        max_broadcast_rows=rules.max_broadcast_rows,
        size_bound=erasure_requests,
        broadcast=broadcast_ids,
    )


def label_trips(
    clean: DataFrame,
    zone_cells: DataFrame,
    rules: CleaningRules = CleaningRules(),
    broadcast_lookup: bool | None = None,
) -> DataFrame:
    """Cap the distance and label both ends (unmatched ends stay, with NULLs)."""
    return geocode_trips(
        filter_distance_cap(clean, rules.cap), zone_lookup(zone_cells), rules.max_broadcast_rows,
        broadcast=broadcast_lookup,
    )


def working_set(
    clean: DataFrame,
    zone_cells: DataFrame,
    rules: CleaningRules = CleaningRules(),
    extra_columns: tuple[str, ...] = (),
    broadcast_lookup: bool | None = None,
) -> DataFrame:
    """Capped, geocoded, fully labelled trips with the report columns.

    ``extra_columns`` keeps more trip columns, such as ``taxi_id``. The
    projection comes before any caching, so only these columns are stored.
    """
    labelled = filter_fully_geocoded(label_trips(clean, zone_cells, rules, broadcast_lookup), GEO_LABELS)
    return labelled.select(*WORKING_SET_COLUMNS, *extra_columns)


def broadcast_decisions(frames: TripFrames, rules: CleaningRules = CleaningRules()) -> tuple[bool, bool]:
    """Whether the erasure requests and the zone lookup are small enough to
    broadcast, both checked in one job."""
    ids_small, lookup_small = have_at_most(
        [frames.erasure_requests, frames.zone_cells], rules.max_broadcast_rows
    )
    return ids_small, lookup_small


def working_set_of(
    frames: TripFrames, rules: CleaningRules = CleaningRules(), extra_columns: tuple[str, ...] = ()
) -> DataFrame:
    """The working set straight from the raw inputs."""
    ids_small, lookup_small = broadcast_decisions(frames, rules)
    clean = clean_trips(frames.trips, frames.erasure_requests, rules, ids_small)
    return working_set(clean, frames.zone_cells, rules, extra_columns, lookup_small)


def clean_trips_in(spark: SparkSession, data_dir: str, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """The clean trips of the inputs laid out in ``data_dir``."""
    frames = load(spark, data_dir)
    return clean_trips(frames.trips, frames.erasure_requests, rules)


def working_set_in(
    spark: SparkSession, data_dir: str, extra_columns: tuple[str, ...] = (), rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """The working set of the inputs laid out in ``data_dir``."""
    return working_set_of(load(spark, data_dir), rules, extra_columns)
