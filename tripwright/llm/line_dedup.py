"""Removal of lines that many documents share.

Every line is exploded, normalised and hashed; lines found in too many distinct
documents are dropped from all of them but one, and each text is put together
again from the positions that stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.hot_keys import join_counted
from tripwright.llm.tables import read_table, written
from tripwright.llm.text import fingerprint, line_key, lines


def dedup_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Texts without the lines that at least ``min_docs`` documents share.

    Lines are compared without white space at their ends and with A to Z in lower
    case; those shorter than ``min_chars`` code points are never dropped. The
    document with the largest id keeps its copies of a shared line.

    Returns one row per input row: the id, ``text`` (what is left), ``n_lines``
    and ``n_dropped``. A NULL or empty text is one empty line and comes back as an
    empty text. Rows with the same id count as one document, and so do rows
    without an id. Other columns are left out.
    """
    return _without_shared_lines(docs, id_col, text_col, min_chars, min_docs).select(
        F.col("_id").alias(id_col), F.col("_left").alias("text"), "n_lines", "n_dropped"
    )


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with the same columns and rows, and in place of each text what ``dedup_lines`` leaves of it."""
    left = _without_shared_lines(docs, id_col, text_col, min_chars, min_docs)
    return left.select([(F.col("_left") if c == text_col else F.col("_row")[c]).alias(c) for c in docs.columns])


def _without_shared_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_docs: int) -> DataFrame:
    others = F.struct(F.lit(0).alias(""), *[F.col(c) for c in docs.columns if c != text_col])
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), others.alias("_row")).withColumn(
        "_version", F.xxhash64("_text")
    )
    keyed = (
        rows.select("_id", "_version", F.posexplode(lines(F.col("_text"))).alias("_pos", "_line"))
        .select("_id", "_version", "_pos", line_key(F.col("_line")).alias("_key"))
        .where(F.char_length("_key") >= min_chars)
    )
    h1, h2 = fingerprint(F.col("_key"))
    keyed = written(keyed.select("_id", "_version", "_pos", h1.alias("_h1"), h2.alias("_h2")), "line-keys")

    # one row per line and document, then one per line: a line in a third of all documents is summed in every task
    shared = (
        keyed.groupBy("_h1", "_h2", "_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .groupBy("_h1", "_h2")
        .agg(F.count(F.lit(1)).alias("_docs"), F.sum("_lines").alias("_lines"), F.max("_id").alias("_keeper"))
        .where(F.col("_docs") >= min_docs)
        .select("_h1", "_h2", "_lines", "_keeper")
    )
    dropped = (
        join_counted(keyed, written(shared, "shared-lines"), ["_h1", "_h2"], "_lines", keyed.count())
        .where(~F.col("_id").eqNullSafe(F.col("_keeper")))
        .groupBy(F.col("_id").alias("_drop_id"), F.col("_version").alias("_drop_version"))
        .agg(F.collect_set("_pos").alias("_drop"))
    )
    joined = rows.join(
        dropped,
        F.col("_id").eqNullSafe(F.col("_drop_id")) & (F.col("_version") == F.col("_drop_version")),
        "left",
    ).select("_id", "_row", lines(F.col("_text")).alias("_lines"), F.coalesce("_drop", F.array().cast("array<int>")).alias("_drop"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_drop"))
    return joined.select(
        "_id",
        "_row",
        F.when(F.size("_drop") == 0, F.array_join("_lines", "\n"))
        .otherwise(F.array_join(F.transform(stay, lambda i: F.col("_lines")[i]), "\n"))
        .alias("_left"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.size("_drop").cast("long").alias("n_dropped"),
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to line deduplication, and the hash of what is left."""
    kept = dedup_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
