"""Packing documents into training sequences of bounded length.

The documents of a partition form one stream of ids. Dynamic programming picks
where the stream is cut: a cut between documents is free, one inside a document
has a price that is lower at the end of a sentence or line, and every place left
empty costs one. The best earlier cut for each place comes from a queue of the
last sequence length, kept in order of cost, so the work is linear.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.llm.tables import read_table
from tripwright.llm.tokens import encoder, small_batches, tokenizer_path

SENTENCE_PRICE = 4
WORD_PRICE = 24
LONGEST_UNCUT = 96


def cut_points(offsets: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut and their prices.

    Stretches of over ``LONGEST_UNCUT`` ids without the end of a sentence, line or
    document may also be cut at regular places inside.
    """
    places = _in_order(offsets, sentence_ends)
    gaps = np.diff(places)
    extra = np.where(gaps > LONGEST_UNCUT, (gaps - 1) // (LONGEST_UNCUT // 3), 0)
    nth = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
    forced = np.repeat(places[:-1], extra) + nth * (LONGEST_UNCUT // 3)
    price = {0: offsets, SENTENCE_PRICE: np.setdiff1d(sentence_ends, offsets), WORD_PRICE: forced}
    all_places = np.concatenate(list(price.values()))
    prices = np.repeat(list(price), [len(p) for p in price.values()])
    order = np.argsort(all_places, kind="stable")
    return all_places[order], prices[order]


def _in_order(*places: np.ndarray) -> np.ndarray:
    """All places once, sorted."""
    merged = np.sort(np.concatenate(places), kind="stable")
    return merged[np.diff(merged, prepend=-1) != 0]


def best_cuts(places: np.ndarray, prices: np.ndarray, length: int, last: bool) -> list[int]:
    """The cheapest cuts of a stream into sequences of at most ``length`` ids.

    ``places`` starts with 0 and no two neighbours lie further apart than ``length``.
    The cuts start with 0. If ``last``, they end with the last place; else with the
    best one to go on from.
    """
    at, price = places.tolist(), prices.tolist()
    came_from = [0] * len(at)
    # the cost up to a cut, plus its place: what a later sequence compares earlier cuts by
    queue: deque[tuple[int, int, int]] = deque([(0, 0, 0)])
    for k in range(1, len(at)):
        here = at[k]
        while here - queue[0][1] > length:
            queue.popleft()
        cost, _, came_from[k] = queue[0]
        cost += price[k] + length
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, here, k))
    k = len(at) - 1 if last else queue[0][2]
    cuts = [at[k]]
    while k:
        k = came_from[k]
        cuts.append(at[k])
    return cuts[::-1]


def pack_documents(
    docs: DataFrame,
    length: int = 1024,
    tokenizer: str | None = None,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document's ids, followed by ``end_id``, in sequences of at most ``length`` ids.

    Returns one row per piece of a document: the id, ``start`` (ids of the document
    before the piece), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence). Documents keep their
    order within a partition, and every id lies in exactly one piece. A NULL or
    empty text has the end id alone; an empty table gives no rows. ``tokenizer`` is
    a byte-level BPE file of the ``tokenizers`` library. Other columns are not read.
    """
    path = tokenizer_path(tokenizer)
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [
            T.StructField(id_col, id_type),
            T.StructField("start", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        number = 0
        waiting: Stretch | None = None
        for batch in small_batches(batches, "text"):
            more = encode(batch["text"], end_id)
            stretch = Stretch(batch["partition"], batch["id"], more.ids, more.offsets, more.cuts)
            waiting = waiting.followed_by(stretch) if waiting else stretch
            places, prices = cut_points(waiting.bounds(), waiting.cuts)
            cuts = best_cuts(places, prices, length, last=False)
            if len(cuts) > 1:
                yield waiting.pieces(cuts, number, id_col)
                number += len(cuts) - 1
                waiting = waiting.after(cuts[-1])
        if waiting and len(waiting.ids):
            places, prices = cut_points(waiting.bounds(), waiting.cuts)
            yield waiting.pieces(best_cuts(places, prices, length, last=True), number, id_col)

    return docs.select(
        F.spark_partition_id().alias("partition"), F.col(id_col).alias("id"), F.col(text_col).alias("text")
    ).mapInArrow(pack, schema)


class Stretch:
    """Documents on end, the first of which may have lost ids that are packed already."""

    def __init__(
        self, partition: pa.Array, doc: pa.Array, ids: np.ndarray, offsets: np.ndarray, cuts: np.ndarray, size: np.ndarray | None = None
    ) -> None:
        self.partition, self.doc, self.ids, self.offsets, self.cuts = partition, doc, ids, offsets, cuts
        self.size = np.diff(offsets) if size is None else size

    def bounds(self) -> np.ndarray:
        return np.concatenate([[0], self.offsets[1:]])

    def followed_by(self, other: Stretch) -> Stretch:
        n = len(self.ids)
        return Stretch(
            pa.concat_arrays([self.partition, other.partition]),
            pa.concat_arrays([self.doc, other.doc]),
            np.concatenate([self.ids, other.ids]),
            np.concatenate([self.offsets[:-1], other.offsets + n]),
            np.concatenate([self.cuts, other.cuts + n]),
            np.concatenate([self.size, other.size]),
        )

    def after(self, place: int) -> Stretch | None:
        """What follows ``place``, which becomes 0; a document begun before it starts below 0."""
        if place == len(self.ids):
            return None
        first = int(np.searchsorted(self.offsets, place, side="right")) - 1
        return Stretch(
            self.partition[first:], self.doc[first:], self.ids[place:], self.offsets[first:] - place, self.cuts[self.cuts > place] - place, self.size[first:]
        )

    def pieces(self, cuts: list[int], number: int, id_col: str) -> pa.RecordBatch:
        """The pieces between ``cuts``, whose sequences are counted on from ``number``."""
        edges = np.array(cuts)
        bounds = self.bounds()
        points = _in_order(edges, bounds[bounds < edges[-1]])
        start, stop = points[:-1], points[1:]
        doc = np.searchsorted(self.offsets, start, side="right") - 1
        sequence = np.searchsorted(edges, start, side="right") - 1
        data = self.ids[: edges[-1]].astype("<u4")
        ids = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(start), [None, pa.py_buffer(points.astype(np.int64) * 4), pa.py_buffer(data)]
        )
        partition = np.asarray(self.partition.take(pa.array(doc))).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [
                self.doc.take(pa.array(doc)),
                pa.array(start - self.offsets[doc]),
                ids.cast(pa.binary()),
                pa.array(self.size[doc]),
                pa.array((partition << 33) + number + sequence),
                pa.array(start - edges[sequence]),
            ],
            names=[id_col, "start", "ids", "doc_tokens", "sequence_id", "offset"],
        )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 1024 ids, with a checksum of their ids."""
    return pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
