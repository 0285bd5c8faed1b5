"""A manifest of hashes that proves which rows a dataset holds.

Every row is a leaf of a hash tree, one tree per language, and the roots of these
trees are the leaves of one more. A row's witness, the hashes beside its way to
the root, proves that the row belongs to the dataset without the other rows.

Trees grow by appending. A finished subtree stays open until the one beside it is
finished too; then the witnesses of both get the other's root, and the two become
one. Leaves are appended in aligned blocks, in parallel, and the roots of the
blocks are appended in the same way, until one root is left.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.tables import written

#: One group appends up to 2 to the power of this many nodes.
LEVELS = 12
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    """The SHA-256 of ``text`` in lower-case hex."""
    return hashlib.sha256(text.encode()).hexdigest()


class GrowingTree:
    """A hash tree of at most ``levels`` levels over ``size`` nodes that are appended from left to right.

    ``left`` and ``right`` hold every node's witness: per level, the hash on that
    side of the node's way up, or nothing.
    """

    def __init__(self, size: int, levels: int = LEVELS) -> None:
        self.left = np.full((size, levels), "", object)
        self.right = np.full((size, levels), "", object)
        self.size = 0
        self._open: list[tuple[int, int, str]] = []  # level, first node and root of each open subtree

    def append(self, node: str) -> None:
        self._open.append((0, self.size, node))
        self.size += 1
        while self._pair_is_open():
            self._join()

    def close(self, levels: int = 0) -> tuple[str, int]:
        """The root and its level, at least ``levels``; a node without a sibling is hashed alone."""
        while len(self._open) > 1 or self._open[0][0] < levels:
            if self._pair_is_open():
                self._join()
            else:
                level, first, root = self._open.pop()
                self._open.append((level + 1, first, digest(root)))
        return self._open[0][2], self._open[0][0]

    def _pair_is_open(self) -> bool:
        return len(self._open) > 1 and self._open[-1][0] == self._open[-2][0]

    def _join(self) -> None:
        level, middle, second = self._open.pop()
        _, start, first = self._open.pop()
        self.right[start:middle, level] = second
        self.left[middle : self.size, level] = first
        self._open.append((level + 1, start, digest(first + second)))


def leaf_hash(*columns: Column) -> Column:
    """The hash of a row: of each value its length in bytes, a colon and the value, or ``-`` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``pos``, the place in their ``tree`` by ``order``, and ``size``, the nodes of that tree.

    The rows are sorted over many partitions; each partition then needs only the
    number of rows before it, so no task holds a whole tree.
    """
    rows = written(
        nodes.repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")),
        "merkle-order",
    )
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = rows.groupBy("tree", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    runs = runs.select("tree", "_part", (F.sum("_n").over(before) - F.col("_n") - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    return rows.join(runs, ["tree", "_part"]).withColumn("pos", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def _append_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """The witness of every node within its block of 2 to the power of ``levels``, and ``top``, the block's root."""

    def fold(block: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        tree = GrowingTree(block.num_rows, levels)
        for node in block["node"].to_pylist():
            tree.append(node)
        top, level = tree.close(levels if block["size"][0].as_py() > 1 << levels else 0)
        for side in ("left", "right"):
            hashes = pa.array(getattr(tree, side)[:, :level].ravel(), pa.string())
            ends = pa.array(np.arange(block.num_rows + 1) * level, pa.int32())
            block = block.append_column(side, pa.ListArray.from_arrays(ends, hashes))
        return block.append_column("top", pa.array([top] * block.num_rows)).select(columns)

    schema = "tree string, pos long, size long, node string, left array<string>, right array<string>, top string"
    columns = ["tree", "pos", "size", "node", "left", "right", "top"]
    nodes = nodes.select("tree", "pos", "size", "node", F.expr(f"pos div {1 << levels}").alias("_block"))
    return nodes.groupBy("tree", "_block").applyInArrow(fold, schema)


def _grown(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The blocks of all trees, then the blocks over their roots, and so on up to one block per tree."""
    block, stages = 1 << levels, []
    while True:
        stages.append(written(_append_blocks(nodes, levels), "merkle-blocks"))
        if (stages[-1].agg(F.max("size")).first()[0] or 0) <= block:
            return stages
        nodes = stages[-1].where(F.col("pos") % block == 0).select(
            "tree", F.expr(f"pos div {block}").alias("pos"), F.ceil(F.col("size") / block).alias("size"), F.col("top").alias("node")
        )


def _with_witnesses(stages: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The nodes of the lowest stage with their whole witnesses; ``above`` has what follows for each tree's root.

    A row of one stage belongs to one block of the stage below.
    """
    for stage in reversed(stages):
        upper = above.select(F.col("tree").alias("_tree"), F.col("pos").alias("_pos"), F.col("left").alias("_left"), F.col("right").alias("_right"), "subroot", "root")
        above = stage.join(upper, (F.col("tree") == F.col("_tree")) & (F.expr(f"pos div {1 << levels}") == F.col("_pos"))).select(
            "tree", "pos", "node", F.concat("left", "_left").alias("left"), F.concat("right", "_right").alias("right"), "subroot", "root"
        )
    return above


def manifest(docs: DataFrame, id_col: str = "doc_id", tree_col: str = "lang", columns: tuple[str, ...] = COLUMNS, levels: int = LEVELS) -> DataFrame:
    """The hash of every row, with its witness up to the root of the whole table.

    A leaf hashes ``columns``. Rows with the same ``tree_col`` form one tree, by
    ascending id (rows without an id first, equal ids by their hash), in which two
    neighbours at a time become their common hash and a last one alone its own. The
    roots of these trees form the last tree, by ascending ``tree_col`` with NULL
    first.

    Returns one row per input row: the id, ``leaf``, ``left`` and ``right`` (per
    level the hash to put before or after, empty if there is none), ``subroot`` (of
    the row's tree) and ``root``. An empty table gives no rows; other columns are
    left out.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    leaves = _placed(
        written(docs.select(tree.alias("tree"), F.col(id_col).alias("id"), leaf_hash(*[F.col(c) for c in columns]).alias("node")), "merkle-leaves"),
        "id",
        "node",
    )
    blocks = _grown(leaves, levels)
    subroots = blocks[-1].where(F.col("pos") == 0).select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("top").alias("node"))
    subroots = _placed(subroots, "of")
    top_blocks = _grown(subroots, levels)
    nothing = F.array().cast("array<string>")
    root = top_blocks[-1].where(F.col("pos") == 0).select("tree", "pos", nothing.alias("left"), nothing.alias("right"), F.lit("").alias("subroot"), F.col("top").alias("root"))
    tops = _with_witnesses(top_blocks, root, levels).select("pos", "left", "right", F.col("node").alias("subroot"), "root")
    above = subroots.select(F.col("of").alias("tree"), "pos").join(tops, "pos").withColumn("pos", F.lit(0))
    proved = _with_witnesses(blocks, above, levels).drop("node")
    return leaves.select("tree", "pos", "id", "node").join(proved, ["tree", "pos"]).select(
        F.col("id").alias(id_col), F.col("node").alias("leaf"), "left", "right", "subroot", "root"
    )


def witness_hash(left: Column, right: Column) -> Column:
    """One hash of all hashes in a witness, from the leaf up."""
    return F.sha2(F.array_join(F.zip_with(left, right, lambda a, b: F.concat(a, b)), ""), 256)


def folded(leaf: Column, left: Column, right: Column) -> Column:
    """The root that a leaf's hash and its witness lead to."""
    sides = F.zip_with(left, right, lambda a, b: F.struct(a.alias("left"), b.alias("right")))
    return F.aggregate(sides, leaf, lambda node, side: F.sha2(F.concat(side["left"], node, side["right"]), 256))


def verify(docs: DataFrame, proofs: DataFrame, id_col: str = "doc_id", columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """Hold rows against the manifest ``proofs`` of the table they should come from.

    Returns every row of ``docs`` with the columns of its manifest entry,
    ``folded_root`` (where its own values lead) and ``verified``, which is true if
    that is the root. Rows whose id the manifest doesn't have, has more than once, or
    that have no id are not verified.
    """
    rows = docs.select(F.col(id_col).alias("id"), leaf_hash(*[F.col(c) for c in columns]).alias("_own"))
    fields = [c for c in proofs.columns if c != id_col]
    entries = proofs.groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*fields)).alias("_entry"))
    found = rows.join(entries.where(F.col("_n") == 1), "id", "left").select("id", "_own", *[F.col("_entry")[c].alias(c) for c in fields])
    root = folded(F.col("_own"), F.col("left"), F.col("right"))
    return found.withColumn("folded_root", root).select(
        F.col("id").alias(id_col), *fields, "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")
    )
