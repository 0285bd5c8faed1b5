"""Documents that hold benchmark texts, even with small edits.

An item of length m that occurs with at most k edits shares at least
m - q + 1 - k * q of its q-grams with that place, all on nearly the same diagonal.
So shared q-grams are counted in overlapping bands of diagonals, bands with too
few are left out, and the rest are aligned within the band. Items too short for
that bound are found as exact runs of whole words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.llm.tables import read_table
from tripwright.llm.tokens import small_batches
from tripwright.llm.words import Words, mixed, split_words, window_hashes

GRAM = 8
EDIT_SHARE = 0.08
#: Shorter items are only found word for word.
SHORTEST = 2 * GRAM
BLOCK_BYTES = 2_000_000
TABLE_BITS = 22


def spaced_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in lower case with one blank after each word, and where each text starts."""
    data = np.insert(words.data, words.at[1:], 32)
    return data, (words.at + np.arange(len(words.at)))[words.first]


def gram_codes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    packed = np.lib.stride_tricks.sliding_window_view(data, GRAM)
    return mixed(np.ascontiguousarray(packed).view(np.uint64).ravel())


class ItemIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, item_ids: list[int], texts: list[str | None], edit_share: float = EDIT_SHARE) -> None:
        words = split_words(pa.array(texts, pa.string()))
        data, at = spaced_words(words)
        size = np.maximum(np.diff(at) - 1, 0)  # without the blank at the end
        self.ids = np.array(item_ids, np.int64)
        self.items = [data[a : a + n] for a, n in zip(at, size)]
        self.edits = (size * edit_share).astype(np.int64)
        self.needed = size - GRAM + 1 - self.edits * GRAM
        fuzzy = (size >= SHORTEST) & (self.needed > 0)
        places = [np.arange(n - GRAM + 1) if f else np.zeros(0, np.int64) for n, f in zip(size, fuzzy)]
        self.item = np.repeat(np.arange(len(size)), [len(p) for p in places])
        self.place = np.concatenate([*places, np.zeros(0, np.int64)])
        codes = gram_codes(data)
        codes = codes[at[self.item] + self.place] if len(codes) else np.zeros(0, np.uint64)
        order = np.argsort(codes, kind="stable")
        self.item, self.place, codes = self.item[order], self.place[order], codes[order]
        self.codes, self.first, self.count = np.unique(codes, return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << TABLE_BITS, bool)
        self.maybe[self.codes >> np.uint64(64 - TABLE_BITS)] = True
        self.band = 2 * int(self.edits.max(initial=0)) + 2
        self.reach = int(size.max(initial=0)) + self.band
        # short items by their number of words: the hash of each
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        hashes, length = words.hashes(), np.diff(words.first)
        for n in np.unique(length[~fuzzy & (size > 0)]).tolist():
            short = np.flatnonzero(~fuzzy & (length == n))
            self.short[n] = short, window_hashes(hashes, n)[words.first[short]]

    def find(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """Text, item, first byte, byte length and edits of each item found, places counted in the spaced words."""
        words = split_words(texts)
        data, at = spaced_words(words)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for text, item, start, edits in [*self._whole_runs(words, at), *self._edited(data, at)]:
            best[text, item] = min(best.get((text, item), (edits, start)), (edits, start))
        return [(text, int(self.ids[k]), start, len(self.items[k]), edits) for (text, k), (edits, start) in sorted(best.items())]

    def _whole_runs(self, words: Words, at: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, first byte and 0 edits of every short item that stands in a text word for word."""
        hashes = words.hashes() if self.short else None
        for n, (items, wanted) in self.short.items():
            codes = window_hashes(hashes, n)
            for word in np.flatnonzero(np.isin(codes, wanted)).tolist():
                text = int(np.searchsorted(words.first, word, side="right")) - 1
                if word + n <= words.first[text + 1]:
                    for item in items[wanted == codes[word]].tolist():
                        yield text, item, int(words.at[word] + word - at[text]), 0

    def _edited(self, data: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, first byte and edits of every longer item, at all places with few enough edits."""
        codes = gram_codes(data)
        if not len(codes) or not len(self.codes):
            return
        where = np.flatnonzero(self.maybe[codes >> np.uint64(64 - TABLE_BITS)])
        slot = np.minimum(np.searchsorted(self.codes, codes[where]), len(self.codes) - 1)
        text = np.searchsorted(at, where, side="right") - 1
        same = (self.codes[slot] == codes[where]) & (where + GRAM <= at[text + 1])
        where, slot, text = where[same], slot[same], text[same]
        count = self.count[slot]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        gram = np.repeat(self.first[slot], count) + nth
        # diagonals count from each text's own start; bands overlap by half, so every occurrence lies in one as a whole
        diagonal = np.repeat(where - at[text], count) - self.place[gram] + self.reach
        pair = np.repeat(text, count) * len(self.items) + self.item[gram]
        bands = (int(np.diff(at).max()) + self.reach) // self.band + 2
        keys, shared = np.unique(np.concatenate([pair * bands + diagonal // self.band + s for s in (0, 1)]), return_counts=True)
        strong = keys[shared >= self.needed[keys // bands % len(self.items)]]
        for key in strong.tolist():
            (text, k), band = divmod(key // bands, len(self.items)), key % bands
            hit = self._align(data[at[text] : at[text + 1]], (band - 1) * self.band - self.reach, k)
            if hit is not None:
                yield text, k, max(hit[1], 0), hit[0]

    def _align(self, text: np.ndarray, low: int, k: int) -> tuple[int, int] | None:
        """The least edits that turn item ``k`` into a stretch of ``text`` on the band of diagonals from ``low`` on, and its start."""
        item, width = self.items[k], 2 * self.band + 1
        near = np.full(len(item) + width, -1, np.int16)  # places beyond the text equal nothing
        first, last = max(low, 0), min(low + len(near), len(text))
        near[first - low : max(last, first) - low] = text[first : max(last, first)]
        steps = np.arange(width)
        cost = np.zeros(width, np.int64)
        for i, byte in enumerate(item):
            change = cost + (near[i : i + width] != byte)
            change[:-1] = np.minimum(change[:-1], cost[1:] + 1)
            cost = np.minimum.accumulate(change - steps) + steps
            if cost.min() > self.edits[k]:
                return None
        end = int(cost.argmin())
        return int(cost[end]), low + end


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list[int], list[str]]]:
    """The benchmark in blocks of bounded size, one at a time."""
    ids, texts, size = [], [], 0
    for row in items.select(F.col(id_col), F.col(text_col)).dropna().toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    edit_share: float = EDIT_SHARE,
) -> DataFrame:
    """Every pair of a document and a benchmark item that occurs in it.

    An item occurs if some stretch of the whole text equals it up to edits of
    ``edit_share`` of its bytes; case and the amount of white space don't count.
    Items under ``SHORTEST`` bytes must occur word for word, so an item of one common
    word occurs in many documents. Items without words are not looked for. Returns the document's id,
    ``item_id``, ``start`` and ``length`` (bytes in the text's words, each followed
    by one blank) and ``edits``, for the best place in each document. Each block of
    items is held against all documents. Rows that repeat are reported each; NULL
    and empty texts hold nothing.
    """
    schema = T.StructType(
        [T.StructField(id_col, docs.schema[id_col].dataType)]
        + [T.StructField(c, T.LongType()) for c in ("item_id", "start", "length", "edits")]
    )
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def against(index: ItemIndex) -> DataFrame:
        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text", 2_000_000):
                found = index.find(batch["text"])
                columns = [pa.array([f[c] for f in found], pa.int64()) for c in range(5)]
                yield pa.RecordBatch.from_arrays([batch["id"].take(columns[0]), *columns[1:]], names=schema.names)

        return rows.mapInArrow(search, schema)

    found = None
    for ids, texts in item_blocks(items, item_id_col, item_text_col):
        part = against(ItemIndex(ids, texts, edit_share))
        found = part if found is None else found.unionAll(part)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def drop_leaks(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item occurs, with all their columns."""

    def clean(rows: DataFrame, index: ItemIndex) -> DataFrame:
        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, text_col, 2_000_000):
                stays = np.ones(batch.num_rows, bool)
                stays[[hit[0] for hit in index.find(batch[text_col])]] = False
                yield batch.filter(pa.array(stays))

        return rows.mapInArrow(keep, docs.schema)

    for ids, texts in item_blocks(items, item_id_col, item_text_col):
        docs = clean(docs, ItemIndex(ids, texts))
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its place."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
