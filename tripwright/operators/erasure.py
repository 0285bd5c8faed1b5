"""Right-to-be-forgotten erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.operators.joins import DEFAULT_BROADCAST_ROWS, has_at_most


def erase_taxis(
    trips: DataFrame,
    ids: DataFrame,
    key: str = "taxi_id",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    size_bound: DataFrame | None = None,
    broadcast: bool | None = None,
) -> DataFrame:
    """Remove every trip whose ``key`` is in ``ids`` (a left anti join).

    A NULL key never matches, so such trips survive; NULL or repeated ids in the
    list are harmless. The id list is broadcast while it is provably small;
    beyond that the join shuffles both sides on the key and adaptive execution
    splits the partitions of very active taxis. ``size_bound`` is a cheaper
    frame with at least as many rows as ``ids`` (such as the raw request log
    the ids are parsed from); its count proves the bound without computing the
    distinct ids first. ``broadcast`` passes a decision already made by the
    caller (for example for several joins in one check).
    """
    side = ids.select(key)
    if broadcast is None:
        broadcast = has_at_most(size_bound if size_bound is not None else side, max_broadcast_rows)
    if broadcast:
        side = F.broadcast(side)
    return trips.join(side, on=key, how="left_anti")
