"""Toxicity scores from a classifier over parts of words.

Every word is the average of the vectors of its character n-grams and of the word
itself, every text the average of its words, and a linear softmax layer reads that
average. Vectors and layer are trained together on labelled texts, so a misspelt
or inflected word that was never seen shares most of its n-grams with known ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.llm.tables import read_table
from tripwright.llm.tokens import small_batches
from tripwright.llm.words import Words, mixed, split_words

BUCKETS = 1 << 18
GRAMS = (4, 5, 6)
LEAST_TEXTS = 3
LEAST_ERRORS = 4.5
MOST_TEXTS = 4_000
MOST_CHARS = 20_000
BLOCK_TEXTS = 50
THRESHOLD = 0.3


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and starts of the distinct words, and which of them each word is."""
    coded = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(words.at) - 1, [None, pa.py_buffer(words.at.astype(np.int64)), pa.py_buffer(words.data)]
    ).dictionary_encode()
    found = coded.dictionary
    at = np.frombuffer(found.buffers()[1], np.int64)[: len(found) + 1] if len(found) else np.zeros(1, np.int64)
    return np.frombuffer(found.buffers()[2] or b"", np.uint8)[: at[-1]], at, np.asarray(coded.indices)


def word_parts(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every part of every word, and which word each belongs to.

    Parts are the word itself and its n-grams of UTF-8 bytes, with a mark at both
    ends of the word.
    """
    n = len(at) - 1
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    marked = np.insert(data, at, 0)  # a zero byte before each word and after the last
    word = np.cumsum(marked == 0) - 1
    code = mixed(marked.astype(np.uint64) + np.uint64(7))
    step = np.uint64(0x9E3779B97F4A7C15)
    parts, owners = [], []
    rolling = code.copy()
    for size in range(2, max(GRAMS) + 1):
        rolling = rolling[:-1] * step + code[size - 1 :]
        if size in GRAMS:
            first, last = word[: len(rolling)], word[size - 1 :]
            inside = (first == last) | ((first + 1 == last) & (marked[size - 1 :] == 0))
            parts.append(mixed(rolling[inside] + np.uint64(size)))
            owners.append(first[inside])
    whole = Words(data, at, at[:0]).hashes()
    parts.append(whole)
    owners.append(np.arange(n))
    return (np.concatenate(parts) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """What each part of a word adds to the log-odds of a text that has nothing else."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for every text; a text without words has that of the bias."""
        words = split_words(texts)
        data, at, which = distinct_words(words)
        parts, owners = word_parts(data, at)
        count = np.bincount(owners, minlength=len(at) - 1)
        value = np.bincount(owners, self.weights[parts], minlength=len(at) - 1) / np.maximum(count, 1)
        total = np.concatenate([[0.0], np.cumsum(value[which])])[words.first]
        mean = np.diff(total) / np.maximum(np.diff(words.first), 1)
        return 1 / (1 + np.exp(-np.clip(mean + self.bias, -30, 30)))


def text_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts, buckets and shares: how much of a text's average each part of its words makes up."""
    words = split_words(texts)
    data, at, which = distinct_words(words)
    parts, owners = word_parts(data, at)
    order = np.argsort(owners, kind="stable")
    parts, per_word = parts[order], np.bincount(owners, minlength=len(at) - 1)
    size = per_word[which]
    nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    share = 1 / np.diff(words.first)[text] / size
    entries = np.repeat(text, size) * BUCKETS + parts[np.repeat((np.cumsum(per_word) - per_word)[which], size) + nth]
    found, where = np.unique(entries, return_inverse=True)
    return found // BUCKETS, found % BUCKETS, np.bincount(where, np.repeat(share, size), len(found))


def train(
    texts: list[str], labels: np.ndarray, share: float, size: int = 4, steps: int = 30, rate: float = 0.3, seed: int = 11
) -> ToxicityModel:
    """A model of ``labels`` (0 or 1), with its bias set for ``share`` of ones among all texts.

    ``size`` is the length of the vectors. Each of the ``steps`` moves them and the
    softmax layer along the gradient of all texts, for each part in proportion to
    how much it varies between texts. A part counts if the shares of texts with it differ
    between the labels by ``LEAST_ERRORS`` standard errors and ``LEAST_TEXTS`` texts
    have it; others tell single texts apart, not the labels.
    """
    n_texts, ones = len(texts), labels.astype(bool)

    def blocks() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for k in range(0, n_texts, BLOCK_TEXTS):
            text, part, value = text_parts(pa.array(texts[k : k + BLOCK_TEXTS], pa.string()))
            yield text + k, part, value

    # the texts are read twice, so that the parts that don't count are never held together
    with_part = np.zeros((2, BUCKETS), np.int64)
    for text, part, _ in blocks():
        for label in (0, 1):
            with_part[label] += np.bincount(part[ones[text] == label], minlength=BUCKETS)
    rates = with_part / np.maximum([[(~ones).sum()], [ones.sum()]], 1)
    both = with_part.sum(0) / n_texts
    error = np.sqrt(both * (1 - both) * (1 / max(ones.sum(), 1) + 1 / max((~ones).sum(), 1)))
    telling = (np.abs(rates[1] - rates[0]) >= LEAST_ERRORS * error) & (with_part.sum(0) >= LEAST_TEXTS) & (error > 0)
    kept = [(text[telling[part]].astype(np.int32), part[telling[part]].astype(np.int32), value[telling[part]]) for text, part, value in blocks()]
    text, part, value = (np.concatenate([b[c] for b in kept]) for c in range(3))
    del kept
    used, part = np.unique(part, return_inverse=True)
    n = len(used)
    spread = np.sqrt(np.bincount(part, value**2, n) / n_texts)
    value = value / spread[part]

    rng = np.random.default_rng(seed)
    vectors, layer, bias = np.zeros((size, n)), rng.normal(0, 1, (size, 2)), np.zeros(2)
    wanted = np.eye(2)[labels.astype(int)]
    weight = (0.5 / np.maximum(wanted.sum(0), 1))[labels.astype(int)][:, None]
    for _ in range(steps):
        averaged = np.stack([np.bincount(text, value * v[part], n_texts) for v in vectors], axis=1)
        odds = averaged @ layer + bias
        odds = np.exp(odds - odds.max(1, keepdims=True))
        error = (odds / odds.sum(1, keepdims=True) - wanted) * weight
        back = error @ layer.T
        vectors -= rate * np.stack([np.bincount(part, value * b[text], n) for b in back.T])
        layer -= rate * averaged.T @ error
        bias -= rate * error.sum(0)
    weights = np.zeros(BUCKETS)
    weights[used] = (layer[:, 1] - layer[:, 0]) @ vectors / spread
    return ToxicityModel(weights, float(bias[1] - bias[0] + np.log(share / (1 - share))))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """A model learnt from at most ``MOST_TEXTS`` labelled texts, up to half of them with each label.

    Which ones is decided by a hash of their ids; texts of over ``MOST_CHARS``
    characters are not learnt from. The share of ones comes from all labels. Rows
    without an id, text or label are left out. With no labels of one kind, every
    text gets the same score.
    """
    labels = labels.select(F.col(id_col).alias("_labelled"), F.col(label_col).cast("int").alias("_label")).dropna()
    counted = labels.agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("_label") == 1, 1).otherwise(0)).alias("ones")).first()
    share = ((counted["ones"] or 0) + 1) / (counted["n"] + 2)
    halves = [labels.where(F.col("_label") == y).orderBy(F.xxhash64("_labelled"), "_labelled").limit(MOST_TEXTS // 2) for y in (0, 1)]
    picked = F.broadcast(halves[0].unionAll(halves[1]))
    rows = (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .where(F.char_length("_text") <= MOST_CHARS)
        .join(picked, F.col("_id") == F.col("_labelled"))
        .select("_id", "_text", "_label")
        .limit(2 * MOST_TEXTS)
        .toPandas()
        .sort_values(["_id", "_text"])
    )
    if rows["_label"].nunique() < 2:
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    return train(rows["_text"].tolist(), rows["_label"].to_numpy(), share)


def score_texts(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher: toxic likelier) of every row, read from the whole text alone.

    NULL and empty texts get the score of a text of which nothing is known. Rows
    with equal texts get equal scores.
    """
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("score", T.DoubleType())])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 2_000_000):
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(model.scores(batch["text"]))], names=[id_col, "score"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores under ``threshold``, with all their columns."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col, 2_000_000):
            yield batch.filter(pa.array(model.scores(batch[text_col]) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training to measure the model: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_to_tables(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """A model of the labelled documents in ``data_dir`` that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score and label, from a model that has not seen the held-out quarter's labels."""
    return score_texts(read_table(spark, data_dir, "documents"), fit_to_tables(spark, data_dir)).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
