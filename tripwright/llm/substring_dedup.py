"""Removal of passages that stand in an earlier document too.

Two documents that share ``width`` words share a whole block of half that length,
however the passage lies in them. So the non-overlapping blocks of all documents
are the index, and every window of that length, at any place, is looked up in it.
Hits are extended to all passages of ``width`` words around them; a passage that
equals one of a smaller id is a repeat, and overlapping repeats are removed as one.

Windows are looked up in buckets by their hash. A batch of texts sends each bucket
one row with all its windows, so a window costs a few bytes and no text is moved. A
roster of the batch travels with them, by which the answers find their texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.tables import read_table, written
from tripwright.llm.tokens import small_batches
from tripwright.llm.words import Words, mixed, split_words, window_hashes

WIDTH = 13
#: Bytes of text whose windows share a bucket.
BUCKET_BYTES = 4_000_000
#: The place of rows without an id, after all others.
LAST = 2**63 - 1
#: Marks of a block window: some document has it in its index, and it was seen more than once.
INDEXED, REPEATED = 1, 2

#: Windows of one batch of texts (``chunk``) that fall into one bucket: their places as steps, their codes and, by runs
#: of one text, the order of the texts. Or the batch's roster: the key of each text and where its words start.
QUESTIONS = """bucket int, chunk long, settled boolean, steps binary, codes binary, counts binary, orders binary,
    places array<long>, versions array<long>, firsts array<int>"""
ANSWERS = "chunk long, spots array<int>, places array<long>, versions array<long>, firsts array<int>"
#: Places in the row that ``place`` and ``version`` name.
SPOTS = "place long, version long, spots array<int>"


def _places(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text of each word, its place there and how many words follow, itself included."""
    size = np.diff(words.first)
    text = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(text)) - words.first[text]
    return text, place, size[text] - place


def _packed(steps: np.ndarray) -> bytes:
    """Small whole numbers with the like bytes of all of them together, which compresses well."""
    return np.ascontiguousarray(steps.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpacked(part: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(part, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _batch_of(rows: list[dict], schema: str) -> pa.RecordBatch:
    """``rows`` as a batch with the columns of ``schema``; missing values are NULL."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
    fields = [field.split() for field in schema.split(",")]
    return pa.RecordBatch.from_arrays([pa.array([row.get(name) for row in rows], kinds[kind]) for name, kind in fields], [name for name, _ in fields])


def _questions(
    nth: int, batch: pa.RecordBatch, words: Words, bucket: np.ndarray, spots: np.ndarray, codes: np.ndarray, settled: np.ndarray, with_order: bool = False
) -> pa.RecordBatch:
    """The windows at ``spots`` of the task's ``nth`` batch in one row per bucket, then the ``settled`` ones and the roster, only to be passed on."""
    chunk = (TaskContext.get().partitionId() << 32) + nth
    order = np.argsort(bucket, kind="stable")
    spots, codes, bucket = spots[order], codes[order], bucket[order]
    rows = []
    for k, start in zip(*np.unique(bucket, return_index=True)):
        part = slice(start, np.searchsorted(bucket, k, side="right"))
        row = {"bucket": int(k), "chunk": chunk, "settled": False, "steps": _packed(np.diff(spots[part], prepend=0)), "codes": codes[part].tobytes()}
        if with_order:
            text = np.searchsorted(words.first, spots[part], side="right") - 1
            runs = np.flatnonzero(np.diff(text, prepend=-1))
            row |= {"counts": _packed(np.diff(runs, append=len(text))), "orders": batch["place"].to_numpy()[text[runs]].tobytes()}
        rows.append(row)
    roster = {c + "s": batch[c].to_numpy() for c in ("place", "version")} | {"firsts": words.first[:-1]}
    rows.append({"bucket": rows[0]["bucket"] if rows else 0, "chunk": chunk, "settled": True, "steps": _packed(np.diff(settled, prepend=0)), **roster})
    return _batch_of(rows, QUESTIONS)


def _answers(questions: DataFrame, hit: Callable[[np.ndarray, np.ndarray | None], np.ndarray], code_type: type) -> DataFrame:
    """The places of all settled windows and of those that are a ``hit`` by the codes and texts of their bucket."""

    def answer(table: pa.Table) -> pa.Table:
        asked = table.filter(pc.invert(table["settled"]))
        spots = [np.cumsum(_unpacked(p)) for p in asked["steps"].to_pylist()]
        codes = np.frombuffer(b"".join(asked["codes"].to_pylist()), code_type)
        orders = None
        if asked["orders"].null_count < asked.num_rows:
            counts = np.concatenate([_unpacked(p) for p in asked["counts"].to_pylist()])
            orders = np.repeat(np.frombuffer(b"".join(asked["orders"].to_pylist()), np.int64), counts)
        keep = hit(codes, orders) if len(codes) else np.zeros(0, bool)
        rows, done = [], 0
        for chunk, own in zip(asked["chunk"].to_pylist(), spots):
            found = own[keep[done : done + len(own)]]
            done += len(own)
            if len(found):
                rows.append({"chunk": chunk, "spots": found})
        for row in table.filter(table["settled"]).select(["chunk", "steps", "places", "versions", "firsts"]).to_pylist():
            rows.append(row | {"spots": np.cumsum(_unpacked(row["steps"]))})
        return pa.Table.from_batches([_batch_of(rows, ANSWERS)])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                spots, places, versions, firsts = (batch[c][k].values.to_numpy(zero_copy_only=False) for c in ("spots", "places", "versions", "firsts"))
                spots = np.sort(spots).astype(np.int64)
                text = np.searchsorted(firsts, spots, side="right") - 1
                own, many = np.unique(text, return_counts=True)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(many)), pa.int32()), pa.array(spots - firsts[text], pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(places[own]), pa.array(versions[own]), lists], ["place", "version", "spots"])

    found = questions.groupBy("bucket").applyInArrow(answer, ANSWERS)
    roster = [F.first(c, ignorenulls=True).alias(c) for c in ("places", "versions", "firsts")]
    found = found.groupBy("chunk").agg(F.flatten(F.collect_list("spots")).alias("spots"), *roster).mapInArrow(deal, SPOTS)
    return found.groupBy("place", "version").agg(F.flatten(F.collect_list("spots")).alias("spots"))


def _bucket(codes: np.ndarray, buckets: int) -> np.ndarray:
    return ((codes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _anchors(rows: DataFrame, width: int, buckets: int) -> DataFrame:
    """The windows of every row that equal an indexed block elsewhere, and a few more."""
    block = (width + 1) // 2

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nth, batch in enumerate(small_batches(batches, "text")):
            words = split_words(batch["text"], as_written=True)
            text, place, left = _places(words)
            starts = np.flatnonzero(left >= block)
            codes = window_hashes(words.hashes(), block)[starts]
            # a window that the batch has twice is a hit already, and only one of them is sent
            known, first, same, many = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
            indexed = np.bincount(same, place[starts] % block == 0, len(known)) > 0
            marks = np.where(indexed, INDEXED, 0) + np.where(many > 1, REPEATED, 0)
            sent = np.sort(first)
            code = (codes[sent] & np.uint64(0xFFFFFFFC)).astype("<u4") | marks[same[sent]].astype("<u4")
            yield _questions(nth, batch, words, _bucket(codes[sent], buckets), starts[sent], code, starts[many[same] > 1])

    def hit(codes: np.ndarray, _: np.ndarray | None) -> np.ndarray:
        same, many = np.unique(codes >> 2, return_inverse=True, return_counts=True)[1:]
        indexed = np.bincount(same, codes & INDEXED, len(many)) > 0
        repeated = (many > 1) | (np.bincount(same, codes & REPEATED, len(many)) > 0)
        return (indexed & repeated)[same]

    return _answers(rows.mapInArrow(look_up, QUESTIONS), hit, np.dtype("<u4"))


def _repeats(rows: DataFrame, width: int, buckets: int) -> DataFrame:
    """Where passages of ``width`` words start that a row with a smaller id has too; ``rows`` has the anchors in ``spots``."""
    reach = width - (width + 1) // 2 + 1

    def extend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nth, batch in enumerate(small_batches(batches, "text")):
            words = split_words(batch["text"], as_written=True)
            text, place, left = _places(words)
            near = _marked(words, batch["spots"], range(1 - reach, 1))
            starts = np.flatnonzero(near & (left >= width))
            hashes = words.hashes()
            codes = window_hashes(hashes, width)[starts]
            # passages side by side mostly have the same least block, and so the same bucket
            blocks = window_hashes(hashes, (width + 1) // 2)
            least = np.minimum.reduce([blocks[k : len(blocks) - reach + 1 + k] for k in range(reach)])
            bucket = _bucket(mixed(least[starts]), buckets)
            # the smallest id of the batch asks for a passage; the others know that they repeat it
            orders = batch["place"].to_numpy()[text[starts]]
            later = _after_first(codes, orders)
            yield _questions(nth, batch, words, bucket[~later], starts[~later], codes[~later], starts[later], with_order=True)

    return _answers(rows.mapInArrow(extend, QUESTIONS), _after_first, np.uint64)


def _after_first(codes: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Whether an equal code has a smaller order."""
    rank = np.lexsort((orders, codes))
    new = np.append(True, codes[rank][1:] != codes[rank][:-1])[: len(codes)]
    least = orders[rank][np.flatnonzero(new)][np.cumsum(new) - 1]
    later = np.zeros(len(codes), bool)
    later[rank] = orders[rank] > least
    return later


def _marked(words: Words, spots: pa.Array, steps: range) -> np.ndarray:
    """Whether each word is one of ``steps`` away from a spot of its text."""
    size = np.diff(words.first)
    lengths = np.asarray(pc.list_value_length(spots).fill_null(0), np.int64)
    text = np.repeat(np.arange(len(size)), lengths)
    place = np.asarray(spots.flatten(), np.int64)
    marked = np.zeros(words.first[-1], bool)
    for step in steps:
        inside = (place + step >= 0) & (place + step < size[text])
        marked[(words.first[text] + place + step)[inside]] = True
    return marked


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """Texts without the passages that a document with a smaller id has too.

    A passage is ``width`` or more words in a row, equal as written; words are runs
    without ASCII white space. Each word that lies in a repeated passage goes, judged
    on the whole texts as they came.

    Returns one row per input row: the integer id, ``text`` (the words that stay,
    joined by one blank), ``n_words`` (before) and ``n_removed``. NULL and empty texts
    have no words. Rows with the same id don't count as smaller than one another;
    rows without an id count as larger than all others. Other columns are left out.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("place"),
        F.xxhash64(text_col).alias("version"),
        F.col(text_col).alias("text"),
    )
    buckets = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    anchors = written(_anchors(rows, width, buckets), "anchors")
    repeats = _repeats(rows.join(anchors, ["place", "version"]), width, buckets)

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch["text"], as_written=True)
            gone = _marked(words, batch["spots"], range(width))
            size = np.diff(words.first)
            removed = np.bincount(np.repeat(np.arange(len(size)), size)[gone], minlength=len(size))
            # every word that stays with a blank after it, then without the last one of each text
            ends = np.insert(words.data, words.at[1:], 32)
            letters = ends[np.repeat(~gone, np.diff(words.at) + 1)]
            at = np.append(0, np.cumsum(np.where(gone, 0, np.diff(words.at) + 1)))[words.first]
            last = at[1:][at[1:] > at[:-1]] - 1
            at = at - np.append(0, np.cumsum(at[1:] > at[:-1]))
            texts = pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(at), pa.py_buffer(np.delete(letters, last)))
            yield pa.RecordBatch.from_arrays([batch["id"], texts.cast(pa.string()), pa.array(size), pa.array(removed)], ["id", "text", "n_words", "n_removed"])

    left = rows.join(repeats, ["place", "version"], "left").mapInArrow(remove, "id long, text string, n_words long, n_removed long")
    return left.withColumnRenamed("id", id_col)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and the hash of what is left."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
