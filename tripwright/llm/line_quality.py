"""Quality rules for documents, among them boilerplate found across a host's documents.

Everything is built-in column functions: the counts of one text come from its
own arrays of words and lines, and line frequencies from two aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.hot_keys import join_counted
from tripwright.llm.tables import read_table, written
from tripwright.llm.text import fingerprint, line_key, lines, using, words

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs twice or more in ``tokens``."""

    def covered(hashes: Column) -> Column:
        marked = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        starts = using(
            F.array_sort(marked),
            lambda s: F.filter(
                s,
                lambda x, k: ((k > 0) & (F.get(s, k - 1)["h"] == x["h"])) | (F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))),
            ),
        )
        return F.aggregate(
            F.array_sort(F.transform(starts, lambda x: x["i"])),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda acc, i: F.struct((acc["n"] + i + window - F.greatest(i, acc["end"])).alias("n"), (i + window).alias("end")),
            lambda acc: acc["n"],
        )

    def windows(hashed: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashed) - window), lambda i: F.xxhash64(*[hashed[i + k] for k in range(window)])
        )

    def count(hashed: Column) -> Column:
        return using(windows(hashed), lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    return F.when(F.size(tokens) <= window, 0).otherwise(
        using(F.transform(tokens, lambda w: F.xxhash64(w)), count)
    )


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` reduced to its other columns and the counts of each text.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words``; a NULL text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = [c for c in docs.columns if c != text_col]
    with_lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit("\t\n\x0b\x0c\r ")) != "")
    counted = docs.select(
        *others,
        words(text).alias("_words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        using(with_lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    return counted.select(
        *others,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
    )


def host_boilerplate(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_docs: int = 10,
) -> DataFrame:
    """Per document, the word characters that lie in lines common on its host.

    A line is common when more than ``min_docs`` distinct documents of the host hold
    it, however large the host is. Lines are compared by their normalised form.
    Returns ``id_col`` and ``common_chars`` for the documents that hold common lines,
    one row per id. Documents without a host form one host of their own.
    """
    line_rows = (
        docs.select(
            F.col(id_col).alias("_id"),
            F.coalesce(F.xxhash64(F.col(host_col).cast("string")), F.lit(0)).alias("_host"),
            F.explode(lines(F.col(text_col))).alias("_line"),
        )
        .select("_id", "_host", line_key(F.col("_line")).alias("_key"))
        .where(F.col("_key") != "")
    )
    h1, h2 = fingerprint(F.col("_key"))
    chars = F.char_length(F.regexp_replace("_key", "[\\x20\\x09-\\x0D]+", ""))
    keyed = written(line_rows.select("_id", "_host", h1.alias("_h1"), h2.alias("_h2"), chars.alias("_chars")), "host-lines")
    common = (
        keyed.groupBy("_host", "_h1", "_h2", "_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .groupBy("_host", "_h1", "_h2")
        .agg(F.count(F.lit(1)).alias("_docs"), F.sum("_lines").alias("_lines"))
        .where(F.col("_docs") > min_docs)
        .drop("_docs")
    )
    return (
        join_counted(keyed, written(common, "common-lines"), ["_host", "_h1", "_h2"], "_lines", keyed.count())
        .groupBy(F.col("_id").alias(id_col))
        .agg(F.sum("_chars").alias("common_chars"))
    )


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_left: float = 0.5,
    min_docs: int = 10,
) -> DataFrame:
    """Counts of each document and whether it is worth keeping.

    ``base_failed`` marks documents with fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` percent of their words in repeated passages.
    ``kept`` is false for those, and for documents of which less than ``min_left``
    of the word characters is left once the lines common on their host are removed.
    One row per input row; rows that share an id share what is removed from them,
    and rows without an id lose no lines. Other columns are not read.
    """
    counts = text_counts(docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text")), "_text")
    removed = host_boilerplate(docs, id_col, text_col, host_col, min_docs).select(
        F.col(id_col).alias("_from"), "common_chars"
    )
    copies = F.col("common_chars")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    left = F.col("word_chars") - F.coalesce(copies, F.lit(0))
    return counts.join(removed, F.col("_doc") == F.col("_from"), "left").select(
        F.col("_doc").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (left >= F.col("word_chars") * min_left)).alias("kept"),
        F.coalesce(copies, F.lit(0)).cast("long").alias("common_chars"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base rules and verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))
