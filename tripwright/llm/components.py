"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.hot_keys import join_counted
from tripwright.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node of ``links`` but the roots.

    ``links`` has the columns ``a`` and ``b``. Every step joins the neighbours of
    each node to the smallest of them, first the larger ones and then the smaller
    ones, until all links lead to a root. That takes few steps even for long chains,
    and no task holds a whole neighbourhood.
    """
    edges = written(_directed(links), "links")
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        larger = _to_smallest(both).where(F.col("low") > F.col("high")).select(F.col("low").alias("a"), F.col("_least").alias("b"))
        edges = written(_directed(larger), "links")
        smaller = _to_smallest(edges)
        smaller = smaller.select(F.col("low").alias("a"), F.col("_least").alias("b")).unionAll(
            smaller.select(F.col("high").alias("a"), F.col("_least").alias("b"))
        )
        edges = written(_directed(smaller), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = now


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end, without loops."""
    return links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()


def _to_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` with ``_least``, the smallest of ``high`` and its neighbours."""
    least = edges.groupBy("high").agg(F.min("low").alias("_least"), F.count(F.lit(1)).alias("_links"))
    return join_counted(edges, least, ["high"], "_links", edges.count()).withColumn("_least", F.least("_least", "high"))
