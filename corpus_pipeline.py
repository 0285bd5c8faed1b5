"""The corpus pipeline: from raw documents to packed training sequences.

Toxic documents go, lines that many documents share are dropped, one document of
each group of near duplicates stays, documents that hold benchmark items go, and
the rest is packed. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.decontamination import drop_leaks
from tripwright.llm.line_dedup import drop_shared_lines
from tripwright.llm.near_dedup import drop_near_duplicates
from tripwright.llm.packing import pack_documents
from tripwright.llm.tables import read_table, written
from tripwright.llm.toxicity import drop_toxic, fit_to_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a model of the labels in ``sf_dir`` doesn't take for toxic."""
    return drop_toxic(docs, fit_to_tables(spark, sf_dir))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the lines that others share; ``n_chars`` follows the text."""
    left = drop_shared_lines(docs)
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no item of the benchmark in ``sf_dir``."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of all documents in sequences of at most 1024."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_shared_lines),
    ("near dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir`` after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
