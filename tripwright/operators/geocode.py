"""Geocoding: label trip ends with a zone and a borough through the cell lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.operators.joins import DEFAULT_BROADCAST_ROWS, has_at_most

ROLE_CELLS = {"pickup": "pickup_h3_index", "dropoff": "dropoff_h3_index"}


def role_labels(lookup: DataFrame, role: str) -> DataFrame:
    """The lookup with its columns renamed for one trip end: ``{role}_zone``,
    ``{role}_borough`` and a private join key. Rows without a cell are left out,
    since they can never match."""
    return lookup.where(F.col("h3_index_hex").isNotNull()).select(
        F.col("h3_index_hex").alias(f"_{role}_cell_key"),
        F.col("zone").alias(f"{role}_zone"),
        F.col("borough").alias(f"{role}_borough"),
    )


def _join_labels(trips: DataFrame, labels: DataFrame, role: str, cell: str, broadcast: bool) -> DataFrame:
    key = f"_{role}_cell_key"
    side = F.broadcast(labels) if broadcast else labels
    return trips.join(side, trips[cell] == side[key], "left").drop(key)


def geocode(
    trips: DataFrame,
    lookup: DataFrame,
    role: str,
    cell_column: str | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``{role}_zone`` and ``{role}_borough`` by a left join on the cell text.

    ``lookup`` has ``zone, borough, h3_index_hex`` (see ``zone_lookup``). Text
    is compared exactly; a trip whose cell is listed k times yields k rows and an
    unmatched trip keeps one row with NULL labels. The lookup is broadcast while
    provably small, which also makes a hot cell harmless: no shuffle on the key.
    """
    labels = role_labels(lookup, role)
    small = has_at_most(labels, max_broadcast_rows)
    return _join_labels(trips, labels, role, cell_column or ROLE_CELLS[role], small)


def geocode_trips(
    trips: DataFrame,
    lookup: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Label both ends: the pickup join, then the dropoff join, to one lookup.

    A trip whose pickup cell matches p rows and dropoff cell d rows yields
    ``max(p, 1) * max(d, 1)`` rows. Both joins use the same label frame, so one
    broadcast of the lookup serves both ends; its size is checked once (or
    ``broadcast`` passes the caller's decision).
    """
    labels = lookup.where(F.col("h3_index_hex").isNotNull()).select(
        F.col("h3_index_hex").alias("_cell"), "zone", "borough"
    )
    if broadcast is None:
        broadcast = has_at_most(lookup, max_broadcast_rows)
    side = F.broadcast(labels) if broadcast else labels
    out = trips
    for role, cell in ROLE_CELLS.items():
        end = side.alias(role)
        out = out.join(end, out[cell] == F.col(f"{role}._cell"), "left").select(
            *[out[c] for c in out.columns],
            F.col(f"{role}.zone").alias(f"{role}_zone"),
            F.col(f"{role}.borough").alias(f"{role}_borough"),
        )
    return out
