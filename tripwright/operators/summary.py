"""Everything the seven reports need, from one reading of the trips.

The clean trips are counted at once by distance bin, by pair of places and by date
and hour (grouping sets of one aggregation), with a last row of totals to check the
reports against. Each task sums its own trips first, so only a few thousand
rows per task are shuffled, whatever the number of trips.

Labels come from the lookup as one list per cell. A trip whose cells are listed
several times counts once per pair of listings in the reports by place and hour,
and once in the bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.functions.columns import distance_bin, hour_of_day, pickup_date
from tripwright.operators import rollup

PLACES = ["pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough"]
KEYS = ["distance_bin", *PLACES, "pickup_date", "hour_of_day"]
#: The keys that the rows of each part are grouped by.
PARTS = {"distances": KEYS[:1], "routes": PLACES, "hours": KEYS[-2:], "totals": []}
MEASURES = ["trips", "fare_sum", "fare_n", "distance_sum", "distance_n", "erased_trips", "labelled_trips"]


def _labels_of_cells(lookup: DataFrame) -> DataFrame:
    """One row per listed cell: ``_cell`` and ``_labels``, the complete labels it is listed with."""
    complete = lookup.where(F.col("h3_index_hex").isNotNull() & F.col("zone").isNotNull() & F.col("borough").isNotNull())
    return complete.groupBy(F.col("h3_index_hex").alias("_cell")).agg(F.collect_list(F.struct("zone", "borough")).alias("_labels"))


def trip_summary(
    clean: DataFrame,
    lookup: DataFrame,
    erased: DataFrame,
    cap: float,
    exact: bool = False,
    broadcast_lookup: bool = True,
    broadcast_ids: bool = True,
) -> DataFrame:
    """Counts and sums of the clean trips for all reports: ``part``, the keys and the measures.

    Rows of the part ``distances`` count all clean trips, those of ``routes`` and
    ``hours`` the trips up to ``cap`` miles with complete labels at both ends. The one
    row of ``totals`` has the number of clean trips, how many of them still belong to a
    taxi in ``erased`` (unique ``taxi_id``), and how many labelled trips there must
    be by the number of labels of their cells. ``exact`` sums decimals of ten places
    instead of doubles, so that trips can be taken out of the sums again.
    """

    def small(side: DataFrame, fits: bool) -> DataFrame:
        return F.broadcast(side) if fits else side

    labels = small(_labels_of_cells(lookup), broadcast_lookup)
    marked = clean.join(small(erased.select("taxi_id", F.lit(True).alias("_erased")), broadcast_ids), "taxi_id", "left")
    for end in ("pickup", "dropoff"):
        side = labels.select(F.col("_cell").alias(f"_{end}_cell"), F.col("_labels").alias(f"_{end}_labels"))
        marked = marked.join(side, F.col(f"{end}_h3_index") == F.col(f"_{end}_cell"), "left")
    capped = F.col("trip_distance") <= cap
    pairs = F.flatten(
        F.transform(
            "_pickup_labels",
            lambda a: F.transform(
                "_dropoff_labels",
                lambda b: F.struct(a.zone.alias(PLACES[0]), a.borough.alias(PLACES[1]), b.zone.alias(PLACES[2]), b.borough.alias(PLACES[3])),
            ),
        )
    )
    rows = marked.select(
        distance_bin().alias("distance_bin"),
        pickup_date().alias("pickup_date"),
        hour_of_day().alias("hour_of_day"),
        "fare_amount",
        "trip_distance",
        "_erased",
        F.when(capped, F.size("_pickup_labels") * F.size("_dropoff_labels")).alias("_labelled"),
        F.posexplode_outer(F.when(capped, pairs)).alias("_nth", "_place"),
    ).select("*", "_place.*")

    by_place = F.col("_place").isNotNull()
    once = F.coalesce(F.col("_nth"), F.lit(0)) == 0
    counted = F.when(F.grouping_id() == _grouping_id("routes"), F.lit("routes"))
    for part in ("distances", "hours", "totals"):
        counted = counted.when(F.grouping_id() == _grouping_id(part), F.lit(part))

    def number(c: str) -> Column:
        return F.col(c).try_cast("decimal(38,10)") if exact else F.col(c)

    def measures(which: Column) -> list[Column]:
        values = [(name, F.when(which, number(c))) for name, c in (("fare", "fare_amount"), ("distance", "trip_distance"))]
        return [F.count_if(which), *[f(v) for _, v in values for f in (F.sum, F.count)]]

    whole, placed = (F.struct(*[m.alias(n) for m, n in zip(measures(which), MEASURES)]) for which in (once, by_place))
    summed = rows.groupingSets([[F.col(k) for k in keys] for keys in PARTS.values()], *[F.col(k) for k in KEYS]).agg(
        counted.alias("part"),
        whole.alias("_whole"),
        placed.alias("_placed"),
        F.count_if(once & F.col("_erased")).alias("erased_trips"),
        F.coalesce(F.sum(F.when(once, F.col("_labelled"))), F.lit(0)).alias("labelled_trips"),
    )
    own = F.when(F.col("part").isin("distances", "totals"), F.col("_whole")).otherwise(F.col("_placed"))
    return summed.withColumn("_own", own).select("part", *KEYS, "_own.*", "erased_trips", "labelled_trips").where(F.col("trips") > 0)


def _grouping_id(part: str) -> int:
    """The number that marks rows grouped by the keys of ``part``: one bit per key, set where it is left out."""
    return int("".join("0" if key in PARTS[part] else "1" for key in KEYS), 2)


def combined(summaries: DataFrame) -> DataFrame:
    """One summary of all trips from the rows of several."""
    return summaries.groupBy("part", *KEYS).agg(*[F.sum(m).alias(m) for m in MEASURES]).where(F.col("trips") > 0)


def without(summary: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """``summary`` after the trips of ``withdrawn``, a part of its trips, have been taken out; both with exact sums."""
    negative = withdrawn.select("part", *KEYS, *[(-F.col(m)).alias(m) for m in MEASURES])
    return combined(summary.unionByName(negative))


def reports_of(summary: DataFrame, k: int = 5) -> dict[str, DataFrame]:
    """The seven reports by folder name."""
    routes, hours = (summary.where(F.col("part") == part) for part in ("routes", "hours"))
    bins = summary.where(F.col("part") == "distances").select(
        F.col("distance_bin").alias("trip_distance"),
        F.try_divide("fare_sum", F.col("fare_n").cast("double")).cast("double").alias("average_total_fare"),
        F.col("trips").cast("long").alias("number_of_trips"),
    )
    return {
        "insight_1": bins,
        "insight_2": rollup.pickups_by(routes, "pickup_zone"),
        "insight_3": rollup.pickups_by(routes, "pickup_borough"),
        "insight_4": rollup.dropoff_stats(routes, "dropoff_zone", "zone", with_count=False),
        "insight_5": rollup.dropoff_stats(routes, "dropoff_borough", "borough", with_count=True),
        "insight_6": rollup.top_destinations(routes, k),
        "insight_7": rollup.trips_per_hour(hours),
    }
