"""Token sequences written in training order.

All texts form streams of ids that are cut into sequences of one length. A keyed
permutation gives each sequence its place in the training order without a sort or
a table of random numbers, and every shard holds one range of places. Records have
a fixed size, so a reader finds any place by arithmetic and can go on from there.

A folder in training order holds the ``records``, the ``documents`` with each one's
position in its stream, and the ``streams`` with what it takes to find their places.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.tables import read_table
from tripwright.llm.tokens import encoder, small_batches, tokenizer_path
from tripwright.llm.words import mixed
from tripwright.sources.storage import new_job_folder

LENGTH = 1024
PER_SHARD = 4096
ROUNDS = 6
RECORD_END = "\r\n"
STREAMS = "part int, first long, total long, key long, length int, per_shard int"
RECORDS = "place long, shard int, doc_id long, start long, ids binary"
PIECES = "place long, offset long, doc_id long, start long, length long"


def training_places(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The place of each of ``numbers`` in an order of 0 to ``total`` - 1 that ``key`` decides.

    A Feistel network permutes the numbers of twice as many bits as a half needs;
    results beyond ``total`` are permuted again until they fall below it.
    """
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    places = numbers.astype(np.uint64)
    todo = np.arange(len(places))
    while len(todo):
        left, right = places[todo] >> half, places[todo] & mask
        for k in range(ROUNDS):
            code = mixed(np.array([(key * ROUNDS + k) % 2**64], np.uint64))
            left, right = right, left ^ (mixed(right + code) & mask)
        places[todo] = (left << half) | right
        todo = todo[places[todo] >= total]
    return places.astype(np.int64)


def record_type(length: int = LENGTH) -> np.dtype:
    """One record: the document of its first id (-1: none), that id's place there, how many ids are real, the ids, and an end mark."""
    return np.dtype([("doc_id", "<i8"), ("start", "<i8"), ("used", "<u4"), ("ids", "<u2", (length,)), ("end", "S2")])


def _sequences(batches: Iterable[pa.RecordBatch], path: str, end_id: int, length: int) -> Iterator[np.ndarray]:
    """The records of one partition's documents, in blocks; the last record is filled up with ``end_id``."""
    encode = encoder(path).encode
    ids, doc, at = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in small_batches(batches, "text"):
        more = encode(batch["text"], end_id)
        at = np.concatenate([at, more.offsets[:-1] + len(ids)])
        ids = np.concatenate([ids, more.ids])
        doc = np.concatenate([doc, np.asarray(batch["id"].fill_null(-1), np.int64)])
        full = len(ids) // length * length
        yield _records(ids[:full], doc, at, length)
        going_on = max(int(np.searchsorted(at, full, side="right")) - 1, 0)
        ids, doc, at = ids[full:], doc[going_on:], at[going_on:] - full
    if len(ids):
        last = _records(np.append(ids, np.full(length - len(ids), end_id, np.uint32)), doc, at, length)
        last["used"] = len(ids)
        yield last


def _records(ids: np.ndarray, doc: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Full records of ``ids``; ``at`` has where each of the documents ``doc`` starts."""
    records = np.zeros(len(ids) // length, record_type(length))
    first = np.arange(len(records)) * length
    text = np.searchsorted(at, first, side="right") - 1
    records["ids"] = ids.reshape(-1, length)
    records["doc_id"], records["start"], records["used"] = doc[text], first - at[text], length
    return records


def write_training_order(
    docs: DataFrame,
    path: str,
    key: int = 1,
    length: int = LENGTH,
    per_shard: int = PER_SHARD,
    tokenizer: str | None = None,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> int:
    """Writes every id of ``docs`` below ``path`` in training order; returns the number of sequences.

    Each folder ``records/shard=K`` has one file with the records (see ``record_type``)
    of places ``K * per_shard`` on. Each text is followed by ``end_id``; NULL texts are
    empty. The vocabulary must fit in 16 bits. ``docs`` is read twice, to count and
    to write, and must give the same rows both times, as a stored table does; the
    job stops if it doesn't. An empty table gives no shards.
    """
    tokens = tokenizer_path(tokenizer)
    rows = docs.select(F.spark_partition_id().alias("part"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, at = encoder(tokens).encode, 0
        for batch in small_batches(batches, "text"):
            offsets = np.asarray(encode(batch["text"], end_id).offsets, np.int64)
            columns = [batch["part"], batch["id"], pa.array(at + offsets[:-1]), pa.array(np.diff(offsets))]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "doc_id", "at", "length"])
            at += int(offsets[-1])

    rows.mapInArrow(measure, "part int, doc_id long, at long, length long").write.parquet(f"{path}/documents")
    measured = docs.sparkSession.read.parquet(f"{path}/documents").groupBy("part").agg(F.max(F.col("at") + F.col("length")).alias("n"))
    counts = {r["part"]: -(-r["n"] // length) for r in measured.collect()}  # one row per partition
    total, first = 0, {}
    for part in sorted(counts):
        first[part] = total
        total += counts[part]
    streams = [(part, n, total, key, length, per_shard) for part, n in first.items()]
    docs.sparkSession.createDataFrame(streams, STREAMS).coalesce(1).write.parquet(f"{path}/streams")

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n = None, 0

        def seen() -> Iterator[pa.RecordBatch]:
            nonlocal part
            for batch in batches:
                part = batch["part"][0].as_py() if batch.num_rows else part
                yield batch

        for records in _sequences(seen(), tokens, end_id, length):
            places = training_places(first[part] + n + np.arange(len(records)), total, key)
            n += len(records)
            size = records.dtype.itemsize - 2
            plain = np.ascontiguousarray(records.view(np.uint8).reshape(len(records), -1)[:, :size])
            offsets = np.arange(len(records) + 1, dtype=np.int32) * size
            value = pa.BinaryArray.from_buffers(pa.binary(), len(records), [None, pa.py_buffer(offsets), pa.py_buffer(plain)])
            yield pa.RecordBatch.from_arrays([pa.array(places), value], names=["place", "value"])
        if part is not None and n != counts.get(part):
            raise RuntimeError("the documents changed between two readings; write them to a table first")

    (
        rows.mapInArrow(place, "place long, value binary")
        .select(F.expr(f"cast(place div {per_shard} as int)").alias("shard"), "place", F.col("value").cast("string"))
        .repartition("shard")
        .sortWithinPartitions("shard", "place")
        .select("shard", "value")
        .write.partitionBy("shard")
        .option("lineSep", RECORD_END)
        .text(f"{path}/records")
    )
    return total


def read_training_order(spark: SparkSession, path: str, start: int = 0, stop: int | None = None) -> DataFrame:
    """The records below ``path`` from place ``start`` on, up to ``stop`` (excluded) if given.

    Returns ``place``, ``shard``, ``doc_id``, ``start`` and ``ids`` (16 bits each,
    without what fills the last one up). Only the shards that hold these places are
    read, so a training run that stopped goes on where it was. A place beyond the
    last record gives no rows; a negative one is an error.
    """
    if start < 0:
        raise ValueError(f"places begin at 0, not at {start}")
    stream = spark.read.parquet(f"{path}/streams").first()
    if stream is None:
        return spark.createDataFrame([], RECORDS)
    length, per_shard = stream["length"], stream["per_shard"]
    stop = stream["total"] if stop is None else min(stop, stream["total"])

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                before = shard * per_shard
                skip = max(start - before, 0)
                records = np.frombuffer(content.as_buffer(), record_type(length))[skip : max(stop - before, 0)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(before + skip + np.arange(len(records))),
                        pa.array(np.full(len(records), shard, np.int32)),
                        pa.array(records["doc_id"], mask=records["doc_id"] < 0),
                        pa.array(records["start"]),
                        pa.array([r["ids"][: r["used"]].tobytes() for r in records], pa.binary()),
                    ],
                    names=["place", "shard", "doc_id", "start", "ids"],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/records")
    wanted = files.where((F.col("shard") >= start // per_shard) & (F.col("shard") <= (stop - 1) // per_shard))
    return wanted.select("shard", "content").mapInArrow(split, RECORDS)


def document_places(spark: SparkSession, path: str) -> DataFrame:
    """Where each document below ``path`` lies: one row per piece of it in a record.

    Returns the record's ``place``, the piece's ``offset`` there, ``doc_id``, its
    ``start`` in the document and its ``length``, the end id included. The places are
    computed from the key; no record is read. Documents without an id keep NULL.
    """

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            total, key, length = (batch[c][0].as_py() for c in ("total", "key", "size"))
            at, n, first = (np.asarray(batch[c], np.int64) for c in ("at", "length", "first"))
            pieces = (at + n - 1) // length - at // length + 1
            row = np.repeat(np.arange(len(at)), pieces)
            record = at[row] // length + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = np.maximum(at[row], record * length)
            end = np.minimum((at + n)[row], (record + 1) * length)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(training_places(first[row] + record, total, key)),
                    pa.array(begin - record * length),
                    batch["doc_id"].take(pa.array(row)),
                    pa.array(begin - at[row]),
                    pa.array(end - begin),
                ],
                names=["place", "offset", "doc_id", "start", "length"],
            )

    # one row per partition of the documents
    streams = F.broadcast(spark.read.parquet(f"{path}/streams").withColumnRenamed("length", "size"))
    return spark.read.parquet(f"{path}/documents").join(streams, "part").mapInArrow(locate, PIECES)


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as shards in training order, read back from the files.

    Returns each record's place, shard, first document and where it begins there,
    number of ids, checksum, and all its documents in order.
    """
    path = new_job_folder(spark, "training-order")
    write_training_order(read_table(spark, data_dir, "documents"), path)
    records = read_training_order(spark, path).select(
        "place", "shard", "doc_id", "start", (F.octet_length("ids") / 2).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32")
    )
    # at most one piece per id of a record
    pieces = document_places(spark, path).groupBy("place").agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id"))).alias("pieces"))
    return records.join(pieces, "place").select(*records.columns, F.col("pieces.doc_id").alias("doc_ids"))
