"""Groups of nearly equal documents.

A document is the set of its five-word shingles. Texts with equal sets are merged
first. Of each remaining set, 128 minimum hashes are kept in 32 orders: sorted by
one of them, similar sets stand next to each other, and sets that share the first
four values form a region. Neighbours in a region whose signatures agree enough are
compared by their full sets, first each set with its nearest one, then those that
are still apart and agree in 512 more minimum hashes as well. To find the nearest
sets, regions with more members than can be compared in one go are split by more
values. Sets that are still apart are looked for in whole regions, block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.llm.components import components
from tripwright.llm.hot_keys import join_counted
from tripwright.llm.tables import read_table, written
from tripwright.llm.tokens import small_batches
from tripwright.llm.words import mixed, split_words

SHINGLE = 5
SIMILAR_PERCENT = 75
ORDERS = 32
DEPTH = 4
REGION = 600
#: Members of a larger region are dealt into blocks of about this size, and every two blocks are compared.
BLOCK = 1_000
#: Signatures of sets that are just similar enough agree in at least this share, but for one pair in ten thousand.
LEAST_AGREEMENT = 0.6
#: The same for the details, which have more values and so stray less.
DETAILS = 512
LEAST_DETAIL_AGREEMENT = 0.68

_RANDOM = np.random.default_rng(7_919)
_PLACES = _RANDOM.integers(1, 2**63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _RANDOM.integers(1, 2**63, ORDERS * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_DETAIL_FACTORS = _RANDOM.integers(1, 2**63, DETAILS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Region(NamedTuple):
    """Sets to compare with each other: their groups, signatures (turned to start with ``order``), sides and details.

    Where there are two sides, sets are compared with those of the other side only.
    """

    root: np.ndarray
    values: np.ndarray
    order: int
    side: np.ndarray
    details: np.ndarray | None


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles.

    A text with fewer than five words has one shingle of all its words, a text
    without words none.
    """
    words = split_words(texts)
    codes = words.hashes()
    n = max(len(codes) - SHINGLE + 1, 0)
    runs = np.zeros(n, np.uint64)
    for k, factor in enumerate(_PLACES):
        runs += codes[k : k + n] * factor
    runs = mixed(runs)
    sets = []
    for start, stop in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if stop - start >= SHINGLE:
            sets.append(_distinct(runs[start : stop - SHINGLE + 1]))
        elif stop > start:
            short = codes[start:stop] * _PLACES[: stop - start]
            sets.append(mixed(np.array([short.sum() + np.uint64(stop - start)], np.uint64)))
        else:
            sets.append(codes[:0])
    return sets


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each set that isn't empty, 16 bits of its least hash under each of the 128 orders."""
    return (_least_hashes(sets, _FACTORS) >> np.uint64(48)).astype(np.uint16)


def details(sets: list[np.ndarray]) -> np.ndarray:
    """For each set that isn't empty, 8 bits of its least hash under each of 512 more orders."""
    return (_least_hashes(sets, _DETAIL_FACTORS) >> np.uint64(56)).astype(np.uint8)


def _least_hashes(sets: list[np.ndarray], factors: np.ndarray) -> np.ndarray:
    full = [s for s in sets if len(s)]
    least = np.empty((len(full), len(factors)), np.uint64)
    if full:
        values = np.concatenate(full)
        starts = np.cumsum([0] + [len(s) for s in full[:-1]])
        for k, factor in enumerate(factors):
            least[:, k] = np.minimum.reduceat(values * factor, starts)
    return mixed(least)


def _sketches(docs: DataFrame) -> DataFrame:
    """Per row: the id, its number of shingles, two hashes of the set, and the signature as 32 whole numbers."""
    schema = T.StructType(
        [
            T.StructField("id", docs.schema["id"].dataType),
            T.StructField("n", T.LongType()),
            T.StructField("h1", T.LongType()),
            T.StructField("h2", T.LongType()),
            T.StructField("sketch", T.ArrayType(T.LongType())),
        ]
    )

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 2_000_000):
            sets = shingle_sets(batch["text"])
            size = np.array([len(s) for s in sets], np.int64)
            h1 = np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64)
            h2 = np.array([mixed(s ^ _PLACES[0]).sum(dtype=np.uint64) for s in sets], np.uint64)
            flat = np.ascontiguousarray(signatures(sets)).view(np.int64).ravel()
            ends = np.concatenate([[0], np.cumsum(np.where(size > 0, ORDERS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(size), pa.array(h1.view(np.int64)), pa.array(h2.view(np.int64)), pa.ListArray.from_arrays(ends, flat)],
                names=schema.names,
            )

    return docs.mapInArrow(sketch, schema)


def _regions(sketches: DataFrame) -> DataFrame:
    """One row per set and order in which it has company: the set's id and its signature, turned to start with that order.

    ``size`` is the number of sets that share the start, and ``region`` the part of
    them in which a set looks for its nearest one.
    """
    members = sketches.select("id", F.posexplode("sketch").alias("order", "start"))
    company = members.groupBy("order", "start").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    company = written(company.withColumn("_members", F.col("size")), "company")
    turned = F.expr(f"concat(slice(sketch, order + 1, {ORDERS}), slice(sketch, 1, order))")
    # the more members a region has, the more values its parts share
    more = F.least(F.ceil(F.log(F.col("size") / REGION) / np.log(4.0)), F.lit(ORDERS - 1)).cast("int")
    return (
        join_counted(members, company, ["order", "start"], "_members", sketches.count() * ORDERS)
        .join(sketches, "id")
        .withColumn("sketch", turned)
        .select(
            "id",
            "sketch",
            "order",
            "size",
            F.xxhash64("order", "start", F.when(F.col("size") > REGION, F.slice("sketch", F.lit(2), more))).alias("region"),
        )
    )


def _blocks(regions: DataFrame) -> DataFrame:
    """``regions`` with all sets that share a start, as one region for every two blocks of them.

    A set is in as many regions as there are blocks. Those of one block have one side.
    """
    count = F.ceil(F.col("size") / BLOCK)
    dealt = regions.withColumn("_block", F.pmod(F.xxhash64("id"), count)).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))
    low, high = F.least("_block", "_other"), F.greatest("_block", "_other")
    return (
        dealt.withColumn("region", F.xxhash64("order", F.col("sketch")[0], low, high))
        .withColumn("side", (F.col("_block") > F.col("_other")).cast("int"))
        .drop("_block", "_other")
    )


def _pairs(regions: DataFrame, pick: Callable[[Region], tuple[np.ndarray, np.ndarray]], reach: int | None = None) -> DataFrame:
    """The pairs that ``pick`` chooses among the members of each region, each once.

    ``pick`` returns the places of both ends of each pair.

    Members are sorted by signature. With ``reach``, each is compared with about as
    many as that before it, which share the longest prefixes with it.
    """
    id_type = regions.schema["id"].dataType
    schema = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in _and_end(batches):
            table = rest if batch is None else pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            if table is None or not table.num_rows:
                continue
            table = table.combine_chunks()
            region = np.asarray(table["region"])
            ids = np.asarray(table["id"])
            root = np.asarray(table["root"])
            flat = np.asarray(table["sketch"].combine_chunks().flatten())
            values = flat.reshape(len(ids), ORDERS)
            order, side = np.asarray(table["order"]), np.asarray(table["side"])
            more = None
            if "details" in table.column_names:
                more = np.asarray(table["details"].combine_chunks().flatten()).reshape(len(ids), DETAILS // 8).view(np.uint8)
            edges = np.flatnonzero(np.diff(region, prepend=region[0] - 1, append=region[-1] - 1))
            if batch is not None:  # the last region may go on
                edges = edges[:-1]
            found_a, found_b = [], []
            for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist()):
                step = reach or stop - start
                for low in range(start, stop, step):
                    part = slice(max(start, low - step), min(stop, low + step))
                    if part.stop - part.start > 1:
                        left, right = pick(Region(root[part], values[part], int(order[start]), side[part], None if more is None else more[part]))
                        found_a.append(ids[part][left])
                        found_b.append(ids[part][right])
            keep = int(edges[-1]) if len(edges) else 0
            rest = None if batch is None else table.slice(keep)
            if found_a:
                a, b = np.concatenate(found_a), np.concatenate(found_b)
                once = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(once[0]), pa.array(once[1])], names=["a", "b"])

    return regions.repartition("region").sortWithinPartitions("region", "sketch", "id").mapInArrow(compare, schema).distinct()


def _and_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _nearest(region: Region) -> tuple[np.ndarray, np.ndarray]:
    """Each set with the one whose signature agrees most with its own."""
    marks = region.values.view(np.uint16)
    agree = _agreement(marks, marks)
    np.fill_diagonal(agree, -1)
    best = agree.argmax(1)
    close = np.flatnonzero(agree[np.arange(len(marks)), best] >= LEAST_AGREEMENT)
    return close, best[close]


def _still_apart(region: Region) -> tuple[np.ndarray, np.ndarray]:
    """All pairs that agree enough but are not in one group yet, each in the first order whose region has both."""
    root, values = region.root, region.values
    groups, size = np.unique(root, return_counts=True)
    largest = root == groups[size.argmax()]  # pairs within the largest group need no look
    first = region.side == 0
    second = ~first if not first.all() else first
    marks = values.view(np.uint16)
    found = []
    for some, others in ((first & ~largest, second), (first & largest, second & ~largest)):
        some, others = np.flatnonzero(some), np.flatnonzero(others)
        a, b = np.nonzero(_agreement(marks[some], marks[others]) >= LEAST_AGREEMENT)
        found.append((some[a], others[b]))
        if second is first:
            break
    a, b = (np.concatenate(ends) for ends in zip(*found))
    new = root[a] != root[b]
    for place in range(ORDERS - region.order, ORDERS):
        new &= values[a, place] != values[b, place]
    a, b = a[new], b[new]
    close = np.zeros(len(a), bool)
    for low in range(0, len(a), 10_000):
        some = slice(low, low + 10_000)
        close[some] = (region.details[a[some]] == region.details[b[some]]).mean(1) >= LEAST_DETAIL_AGREEMENT
    return a[close], b[close]


def _agreement(some: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The share of equal values in the signatures of each of ``some`` and each of ``marks``."""
    equal = np.empty((len(some), len(marks)), np.float32)
    for k, one in enumerate(some):
        equal[k] = (marks == one).mean(1, dtype=np.float32)
    return equal


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = np.sort(np.concatenate([x, y]), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= SIMILAR_PERCENT * (len(both) - shared))
        return pd.Series(out, dtype=bool)

    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .where(similar("of_a", "of_b"))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's group of near duplicates.

    Two documents are linked if their shingle sets have a Jaccard similarity of 0.75
    or more, and a group is all that links reach. Returns one row per input row: the
    id, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept``
    (whether it is the document's own). Documents without words stand alone. Rows
    that share an id count as one document; rows without an id are not kept, unless
    they stand alone. Ids are whole numbers. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = written(_sketches(rows), "sketches")
    merged = written(
        sketches.where(F.col("n") > 0).groupBy("h1", "h2", "n").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch")), "merged"
    )
    regions = written(_regions(merged.where(F.col("id").isNotNull()).select("id", "sketch")), "regions")

    def shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 2_000_000):
            sets = shingle_sets(batch["text"])
            full = [s for s in sets if len(s)]
            flat = details(full).view(np.int64).ravel()
            ends = np.arange(len(full) + 1, dtype=np.int32) * (DETAILS // 8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].filter(pa.array([len(s) > 0 for s in sets], pa.bool_())),
                    pa.array([s.tobytes() for s in full], pa.binary()),
                    pa.ListArray.from_arrays(ends, flat),
                ],
                names=["id", "shingles", "details"],
            )

    near = _pairs(regions.withColumn("root", F.col("id")).withColumn("side", F.lit(0)), _nearest, REGION)
    near = written(near, "pairs")
    wanted = regions.select("id").distinct()
    sets = written(rows.join(wanted, "id", "left_semi").mapInArrow(shingles, "id long, shingles binary, details array<long>"), "shingles")
    groups = components(_links(near, sets))
    placed = regions.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    placed = placed.select(*regions.columns, "root").join(sets.select("id", "details"), "id")
    apart = _pairs(_blocks(placed), _still_apart).join(near, ["a", "b"], "left_anti")
    groups = components(_links(apart, sets).unionAll(groups.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    group_of = merged.join(groups, F.col("id") == F.col("node"), "left").select("h1", "h2", "n", F.coalesce("root", "id").alias("root"))
    found = sketches.select("id", "n", "h1", "h2").join(group_of, ["h1", "h2", "n"], "left")
    component = F.coalesce("root", "id")
    return found.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    All rows of that document stay, and so do rows without an id.
    """
    repeats = near_duplicates(docs, id_col, text_col).where(~F.col("kept")).select(F.col(id_col).alias("_repeat"))
    return docs.join(repeats, F.col(id_col).cast("long") == F.col("_repeat"), "left_anti")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
