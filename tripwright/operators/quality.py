"""Data-quality operators: lookup problems, duplicates, coverage and the funnel.

The per-cell statistics of the lookup (how many rows list a cell, how many of
them carry both labels) have one row per distinct cell. Joining trips to them
never multiplies rows, so every count below is computed in a single pass over
the trips with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.operators.joins import DEFAULT_BROADCAST_ROWS, has_at_most

ROLES = ("pickup", "dropoff")


def zone_lookup_problems(zone_cells: DataFrame) -> DataFrame:
    """Lookup rows geocoding cannot use or that make it ambiguous.

    ``problem`` by precedence: ``null_cell`` (no cell), ``conflicting_cell``
    (another row lists the cell with other labels, NULL equal to NULL),
    ``duplicate_cell`` (another row lists the cell with the same labels) and
    ``null_label`` (zone or borough missing). Clean rows are left out.
    """
    per_cell = Window.partitionBy("h3_index")
    labels = F.struct("zone", "borough")
    rows = F.count(F.lit(1)).over(per_cell)
    variants = F.size(F.collect_set(labels).over(per_cell))
    problem = (
        F.when(F.col("h3_index").isNull(), F.lit("null_cell"))
        .when(variants > 1, F.lit("conflicting_cell"))
        .when(rows > 1, F.lit("duplicate_cell"))
        .when(F.col("zone").isNull() | F.col("borough").isNull(), F.lit("null_label"))
    )
    return (
        zone_cells.select("h3_index", "zone", "borough", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def cell_stats(lookup: DataFrame) -> DataFrame:
    """One row per listed cell: ``cell``, ``listed`` rows and ``labelled`` rows
    (both zone and borough present)."""
    return (
        lookup.where(F.col("h3_index_hex").isNotNull())
        .groupBy(F.col("h3_index_hex").alias("cell"))
        .agg(
            F.count(F.lit(1)).alias("listed"),
            F.count(F.when(F.col("zone").isNotNull() & F.col("borough").isNotNull(), 1)).alias(
                "labelled"
            ),
        )
    )


def with_cell_stats(
    trips: DataFrame, lookup: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Add ``{role}_listed`` and ``{role}_labelled`` for both trip ends.

    Unlisted cells get 0. Row count is unchanged.
    """
    stats = cell_stats(lookup)
    small = has_at_most(stats, max_broadcast_rows)
    out = trips
    for role in ROLES:
        side = stats.select(
            F.col("cell").alias(f"_{role}_cell"),
            F.col("listed").alias(f"_{role}_listed"),
            F.col("labelled").alias(f"_{role}_labelled"),
        )
        if small:
            side = F.broadcast(side)
        out = out.join(side, out[f"{role}_h3_index"] == side[f"_{role}_cell"], "left")
        out = (
            out.withColumn(f"{role}_listed", F.coalesce(F.col(f"_{role}_listed"), F.lit(0)))
            .withColumn(f"{role}_labelled", F.coalesce(F.col(f"_{role}_labelled"), F.lit(0)))
            .drop(f"_{role}_cell", f"_{role}_listed", f"_{role}_labelled")
        )
    return out


def _at_least_one(c: Column) -> Column:
    return F.greatest(c, F.lit(1))


def geocoding_coverage(capped: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per role, trips, trips whose cell the lookup lists, and their share."""
    stats = with_cell_stats(capped.select("pickup_h3_index", "dropoff_h3_index"), lookup)
    totals = stats.agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("pickup_listed") > 0, 1)).alias("pickup"),
        F.count(F.when(F.col("dropoff_listed") > 0, 1)).alias("dropoff"),
    )
    per_role = totals.select(
        "trips",
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pickup").alias("matched")),
                F.struct(F.lit("dropoff").alias("role"), F.col("dropoff").alias("matched")),
            )
        ).alias("r"),
    )
    return per_role.select(
        F.col("r.role").alias("role"),
        "trips",
        F.col("r.matched").alias("matched"),
        F.try_divide(F.col("r.matched").cast("double"), F.col("trips")).alias("share"),
    )


def unmatched_cells(
    capped: DataFrame, lookup: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Trip cells the lookup cannot label, with trips per (role, cell).

    Each trip contributes its two ends; ends whose cell is listed are removed by
    an anti join against the distinct listed cells; NULL cells stay.
    """
    ends = capped.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pickup_h3_index").alias("cell")),
                F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_h3_index").alias("cell")),
            )
        ).alias("e")
    ).select("e.role", "e.cell")
    listed = lookup.where(F.col("h3_index_hex").isNotNull()).select(
        F.col("h3_index_hex").alias("cell")
    ).distinct()
    if has_at_most(listed, max_broadcast_rows):
        listed = F.broadcast(listed)
    return (
        ends.join(listed, on="cell", how="left_anti")
        .groupBy("role", "cell")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def duplicate_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Distinct rows that occur at least twice, with how often they occur.

    Grouping compares NULL equal to NULL and NaN equal to NaN.
    """
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(copies))
        .where(F.col(copies) >= 2)
    )


# Anomaly kinds of the meter clock, in report order.
TIME_ANOMALIES = ["missing_dropoff", "dropoff_before_pickup", "over_24_hours", "impossible_speed"]


def trip_time_anomalies(trips: DataFrame, max_mph: float = 100.0) -> DataFrame:
    """Trips per meter-clock anomaly, with their share of all trips, in one pass.

    ``missing_dropoff``: no dropoff time. ``dropoff_before_pickup``: the meter
    stopped before it started. ``over_24_hours``: a trip longer than a day.
    ``impossible_speed``: a positive duration and a finite positive distance
    implying more than ``max_mph`` miles per hour. A trip can count in several.
    """
    seconds = F.timestamp_diff("SECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    distance = F.col("trip_distance")
    conditions = {
        "missing_dropoff": F.col("tpep_dropoff_datetime").isNull(),
        "dropoff_before_pickup": seconds < 0,
        "over_24_hours": seconds > 24 * 3600,
        "impossible_speed": (seconds > 0) & (distance > 0) & ~F.isnan(distance)
        & (distance / (seconds / 3600.0) > max_mph),
    }
    totals = trips.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count(F.when(cond, 1)).alias(kind) for kind, cond in conditions.items()],
    )
    kinds = F.array(
        *[F.struct(F.lit(k).alias("kind"), F.col(k).alias("trips")) for k in TIME_ANOMALIES]
    )
    return totals.select("_all", F.explode(kinds).alias("k")).select(
        F.col("k.kind").alias("kind"),
        F.col("k.trips").alias("trips"),
        F.try_divide(F.col("k.trips").cast("double"), F.col("_all")).alias("share"),
    )
