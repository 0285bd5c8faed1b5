"""Graph algorithms over the zone travel network, as iterated DataFrame joins.

Nodes are zone labels and edges are route counts. Each iteration is a join of
the edge table with the current node values and an aggregation per node, so
the work is distributed like any other join; every few iterations the node
values are checkpointed to the shared checkpoint folder to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.operators.joins import DEFAULT_BROADCAST_ROWS
from tripwright.sources.storage import ensure_checkpoint_dir


def zone_edges(working_set: DataFrame) -> DataFrame:
    """Directed weighted edges ``src, dst, weight`` (trips), self-routes included."""
    return working_set.groupBy(
        F.col("pickup_zone").alias("src"), F.col("dropoff_zone").alias("dst")
    ).agg(F.count(F.lit(1)).alias("weight"))


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every node that appears at either end of an edge: one ``node`` column."""
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def _materialize(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all nodes.

    The ranks solve ``r(b) = (1-d)/N + d * (sum_a r(a) w(a,b)/W(a) + S/N)``,
    where ``S`` is the rank of nodes without outgoing weight; they sum to 1.

    A step joins the transition table (one row per route, at most the zone
    pairs) with the broadcast ranks, adds the uniform term as one row per node
    and sums per node, carrying each node's previous rank along. The new ranks
    are checkpointed to the shared folder, so every step plans a short,
    fixed-size query, and one small aggregate over them returns the two scalars
    the next step needs: the dangling mass ``S`` and the largest change. Stops once the largest change is
    below ``tolerance``. Returns ``node, rank``.
    """
    edges = _materialize(edges.select("src", "dst", F.col("weight").cast("double").alias("weight")))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    nodes = _materialize(
        graph_nodes(edges)
        .join(out_weight.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
        .select("node", F.coalesce(F.col("dangling"), F.lit(True)).alias("dangling"))
    )
    stats = nodes.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("dangling"), 1)).alias("k")).first()
    n = stats["n"]
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    transition = _materialize(
        edges.join(out_weight, "src").select(
            "src", "dst", (damping * F.col("weight") / F.col("_out")).alias("p")
        )
    )
    ranks = _materialize(nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank")))
    dangling_mass = stats["k"] / n
    # The node count is known, so it is the proof that the ranks may be broadcast.
    small = n <= max_broadcast_rows
    while True:
        uniform = (1.0 - damping) / n + damping * dangling_mass / n
        # Three kinds of rows per node, summed in one aggregation: the rank
        # flowing in over each route, the uniform share, and the node's previous
        # rank (kept aside to measure the change without another join).
        current = F.broadcast(ranks) if small else ranks
        spread = transition.join(current, transition.src == current.node).select(
            F.col("dst").alias("node"), F.lit(None).cast("boolean").alias("dangling"),
            (F.col("rank") * F.col("p")).alias("part"), F.lit(None).cast("double").alias("old"),
        )
        base = nodes.select("node", "dangling", F.lit(uniform).alias("part"), F.lit(None).cast("double").alias("old"))
        previous = ranks.select("node", "dangling", F.lit(0.0).alias("part"), F.col("rank").alias("old"))
        stepped = _materialize(
            spread.unionByName(base).unionByName(previous).groupBy("node").agg(
                F.max("dangling").alias("dangling"), F.sum("part").alias("rank"), F.max("old").alias("old")
            )
        )
        summary = stepped.agg(
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)).alias("s"),
            F.max(F.abs(F.col("rank") - F.col("old"))).alias("d"),
        ).first()
        ranks = stepped.select("node", "dangling", "rank")
        dangling_mass = summary["s"]
        if summary["d"] is None or summary["d"] < tolerance:
            break
    return ranks.select("node", "rank")


def connected_components(
    edges: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Undirected connected components by minimum-label propagation.

    Every node starts with its own label and repeatedly takes the smallest label
    among itself and its neighbours, until no label changes; the result is the
    smallest node label of each component (code-point order). Iterations are
    bounded by the component diameter. Returns ``node, component``.
    """
    edges = _materialize(edges.select("src", "dst"))
    links = edges.where(F.col("src") != F.col("dst"))
    both = _materialize(
        links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    )
    labels = _materialize(graph_nodes(edges).select("node", F.col("node").alias("component")))
    small = labels.count() <= max_broadcast_rows
    while True:
        # Each node's smallest neighbouring label and its own label, side by
        # side in one aggregation, so the change needs no second join.
        current = F.broadcast(labels) if small else labels
        offers = both.join(current, both.src == current.node).select(
            F.col("dst").alias("node"), F.col("component").alias("_offer"), F.lit(None).cast("string").alias("_own")
        )
        own = labels.select("node", F.col("component").alias("_offer"), F.col("component").alias("_own"))
        updated = _materialize(
            offers.unionByName(own).groupBy("node").agg(F.min("_offer").alias("component"), F.max("_own").alias("_own"))
        )
        changed = updated.where(F.col("component") != F.col("_own")).limit(1).count()
        labels = updated.select("node", "component")
        if changed == 0:
            break
    return labels
