"""Language-model scores of documents, as joins with n-gram count tables.

The model counts all words and word pairs over all documents, by 64-bit hashes. A
word that follows another as it does elsewhere scores by the pair's count over the
first word's; else the score backs off to the word's own share of all words, times
0.4. A word that no other text holds scores less than any that one does.

Texts are kept as numbered words in chunks of some thousand texts. A chunk deals
the hashes of its distinct words and pairs, in order, to the parts of the count
table, and gets back their counts in the same order, 0 for those that only one text
holds. These back off.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.llm.tables import read_table, written
from tripwright.llm.tokens import small_batches
from tripwright.llm.words import mixed, split_words

BACKOFF = 0.4
CHUNK_BYTES = 8_000_000
#: Words of all texts per part of the count table; a part counts about as many pairs and some words.
PART_WORDS = 500_000
#: Stands before the first word of a text.
START = 0


def packed(values: np.ndarray) -> bytes:
    """``values`` with their first bytes together, then their second ones and so on, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The values of type ``kind`` that ``packed`` wrote."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def count_part(part: pa.Table) -> pa.Table:
    """One part of the count table: for each chunk the counts of the n-grams it sent, 0 where one text has all."""
    sent = {c: [unpacked(x.as_buffer(), kind) for x in part[c]] for c, kind in (("grams", np.uint64), ("times", np.uint32), ("texts", np.uint8))}
    grams, which = np.unique(np.concatenate([np.cumsum(x, dtype=np.uint64) for x in sent["grams"]]), return_inverse=True)
    times, texts = (np.bincount(which, np.concatenate(sent[c]), len(grams)).astype(np.int64) for c in ("times", "texts"))
    counts = np.split(np.where(texts > 1, times, 0)[which], np.cumsum([len(x) for x in sent["grams"]])[:-1])
    return pa.table({"chunk": part["chunk"], "part": part["part"], "counts": pa.array(map(packed, counts), pa.binary())})


class Chunk:
    """The distinct pairs of every text of a chunk and the n-grams that they need counts of."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray, codes: np.ndarray) -> None:
        """``sizes`` has the words per text, ``words`` the hashes of the distinct words, ``codes`` all words in order."""
        first = np.append(0, np.cumsum(sizes))
        codes = codes.astype(np.int64) + 1
        before = np.append(0, codes[:-1])[: len(codes)]
        before[first[:-1][sizes > 0]] = START
        width = len(words) + 1
        pairs, pair = np.unique(before * width + codes, return_inverse=True)
        text = np.repeat(np.arange(len(sizes)), sizes)
        own, self.times = np.unique(text * max(len(pairs), 1) + pair, return_counts=True)
        self.text, self.pair = own // max(len(pairs), 1), own % max(len(pairs), 1)
        self.before, self.word = pairs // width, pairs % width
        self._hashes = np.append(np.uint64(START), words)
        self._texts_of_word = np.bincount(np.unique(text * width + codes) % width, minlength=width)[1:]
        self._times_of_word = np.bincount(codes, minlength=width)[1:]

    def grams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The hash of every distinct word and then of every pair, how often it occurs and in how many texts."""
        n = len(self.before)
        pairs = mixed(self._hashes[self.before] * np.uint64(0x9E3779B97F4A7C15) + mixed(self._hashes[self.word] + np.uint64(1)))
        return (
            np.concatenate([self._hashes[1:], pairs]),
            np.concatenate([self._times_of_word, np.bincount(self.pair, self.times, n).astype(np.int64)]),
            np.concatenate([self._texts_of_word, np.bincount(self.pair, minlength=n)]),
        )

    def scores(self, counts: np.ndarray, starts: int, total: int) -> np.ndarray:
        """The log-score of every distinct pair of a text; ``counts`` are those of all n-grams in order of their hashes."""
        n_words = len(self._hashes) - 1
        known = np.empty(n_words + len(self.before), np.int64)
        known[np.argsort(self.grams()[0], kind="stable")] = counts
        of_word, of_pair = np.append(starts, known[:n_words]), known[n_words:][self.pair]
        seen = np.where(of_word > 0, of_word, BACKOFF)
        alone = np.log(BACKOFF * seen[self.word[self.pair]] / total)
        after = np.log(np.maximum(of_pair - self.times, 1) / seen[self.before[self.pair]])
        return np.where(of_pair > 0, after, alone) * self.times


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mean log-score per word of every document under a model of all others.

    All words and pairs are counted in full. A document's own pairs are taken off the
    counts it is scored with, and a word that only its own text holds scores as if it
    had been seen ``BACKOFF`` times. Returns one row per id with ``n_words`` and
    ``score`` (0 at most, higher: more like the rest). Rows with the same id count as
    one document, as do rows without an id; documents without words have the score
    NULL.
    """
    id_type = docs.schema[id_col].dataType
    chunk_schema = T.StructType(
        [
            T.StructField("chunk", T.LongType()),
            T.StructField("ids", T.ArrayType(id_type)),
            T.StructField("sizes", T.ArrayType(T.IntegerType())),
            T.StructField("words", T.BinaryType()),
            T.StructField("codes", T.BinaryType()),
        ]
    )

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, batch in enumerate(small_batches(batches, "text", CHUNK_BYTES)):
            words = split_words(batch["text"])
            known, codes = np.unique(words.hashes(), return_inverse=True)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (batch["id"], pa.array(np.diff(words.first).astype(np.int32)))]
            values = [pa.array([packed(x)], pa.binary()) for x in (np.diff(known, prepend=np.uint64(0)), codes.astype(np.uint32))]
            chunk = pa.array([(TaskContext.get().partitionId() << 12) + k], pa.int64())
            yield pa.RecordBatch.from_arrays([chunk, *lists, *values], chunk_schema.names)

    def read(batch: pa.RecordBatch, row: int) -> Chunk:
        words, codes = (unpacked(batch[c][row].as_buffer(), kind) for c, kind in (("words", np.uint64), ("codes", np.uint32)))
        return Chunk(batch["sizes"][row].values.to_numpy(zero_copy_only=False), np.cumsum(words, dtype=np.uint64), codes)

    chunks = written(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(number, chunk_schema), "word-chunks")
    sizes = chunks.select(F.explode("sizes").alias("n")).agg(F.sum("n").alias("total"), F.count_if(F.col("n") > 0).alias("starts")).first()
    total, starts = sizes["total"] or 1, sizes["starts"]

    parts = total // PART_WORDS + 1
    sent_schema = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("grams", pa.binary()), ("times", pa.binary()), ("texts", pa.binary())])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                grams, times, texts = read(batch, row).grams()
                order = np.argsort(grams, kind="stable")
                grams, times, texts = grams[order], times[order].astype(np.uint32), np.minimum(texts[order], 2).astype(np.uint8)
                part = ((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
                names, first = np.unique(part, return_index=True)
                for name, a, b in zip(names.tolist(), first, np.append(first[1:], len(part))):
                    steps = np.diff(grams[a:b], prepend=np.uint64(0))
                    values = [batch["chunk"][row].as_py(), name, packed(steps), packed(times[a:b]), packed(texts[a:b])]
                    yield pa.RecordBatch.from_pylist([dict(zip(sent_schema.names, values))], sent_schema)

    # an n-gram has at most one entry per chunk, so frequent ones make no part large
    sent = chunks.select("chunk", "sizes", "words", "codes").mapInArrow(deal, "chunk long, part int, grams binary, times binary, texts binary")
    counted = sent.groupBy("part").applyInArrow(count_part, "chunk long, part int, counts binary")
    answers = written(counted.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("part", "counts"))).alias("known")), "gram-counts")
    answers = answers.select("chunk", F.col("known.counts").alias("counts"))
    scored_schema = T.StructType([T.StructField("id", id_type), T.StructField("n_words", T.LongType()), T.StructField("total", T.DoubleType())])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk, ids = read(batch, row), batch["ids"][row].values
                counts = [unpacked(x.as_buffer(), np.int64) for x in batch["counts"][row].values or ()]
                sums = np.bincount(chunk.text, chunk.scores(np.concatenate([*counts, np.zeros(0, np.int64)]), starts, total), len(ids))
                n_words = batch["sizes"][row].values.cast(pa.int64())
                yield pa.RecordBatch.from_arrays([ids, n_words, pa.array(sums)], scored_schema.names)

    scored = chunks.join(answers, "chunk", "left").mapInArrow(score, scored_schema).groupBy("id").agg(F.sum("n_words").alias("n_words"), F.sum("total").alias("total"))
    return scored.select(F.col("id").alias(id_col), "n_words", F.try_divide("total", "n_words").alias("score"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document reads like the rest of the corpus."""
    return score_documents(read_table(spark, data_dir, "documents"))
