"""Join helpers that keep broadcasts bounded."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast. A row of an id
# list or of the zone lookup is well under 200 bytes, so this keeps a broadcast
# below a few hundred MB on every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def has_at_most(side: DataFrame, max_rows: int) -> bool:
    """True when ``side`` has at most ``max_rows`` rows.

    A plain count: every task counts its own rows and only one number per task
    is shuffled, so the check stays cheap and parallel even on a large side
    (a row limit would funnel up to ``max_rows`` rows per task into one task).
    """
    if max_rows <= 0:
        return False
    return side.count() <= max_rows


def have_at_most(sides: list[DataFrame], max_rows: int) -> list[bool]:
    """``has_at_most`` for several frames in one job: the sides, tagged with
    their position, are counted per tag in one aggregation."""
    if max_rows <= 0 or not sides:
        return [False] * len(sides)
    tagged = [side.select(F.lit(i).alias("_side")) for i, side in enumerate(sides)]
    counts = functools.reduce(DataFrame.union, tagged).groupBy("_side").count().collect()
    found = {r["_side"]: r["count"] for r in counts}
    return [found.get(i, 0) <= max_rows for i in range(len(sides))]


def broadcast_if_bounded(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``side`` for a broadcast join only when it provably has at most ``max_rows`` rows.

    Larger sides are returned unhinted, so the join falls back to a shuffled
    join (sort-merge or shuffled hash), where adaptive execution splits skewed
    keys.
    """
    return F.broadcast(side) if has_at_most(side, max_rows) else side
