"""Joins to counted keys of which a few may have a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with a larger share of all rows are broadcast; there are at most 1 / FREQUENT_SHARE of them.
FREQUENT_SHARE = 1e-4


def join_counted(rows: DataFrame, counted: DataFrame, keys: list[str], count: str, total: int) -> DataFrame:
    """The rows of ``rows`` whose keys ``counted`` has, with its other columns but ``count``.

    ``counted`` has one row per key and in ``count`` how many of the ``total`` rows
    have it. Rows with frequent keys find them in a broadcast table and are not
    moved, so the shuffled rest has no key that fills a task. Keys are not NULL.
    """
    often = F.col(count) > FREQUENT_SHARE * total
    frequent, rare = F.broadcast(counted.where(often).drop(count)), counted.where(~often).drop(count)
    others = rows.join(frequent.select(keys), keys, "left_anti")
    return rows.join(frequent, keys).unionByName(others.join(rare, keys))
