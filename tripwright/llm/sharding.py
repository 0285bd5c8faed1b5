"""Training shards that all hold the same mixture of sources.

The rows of each source are ranked in a seeded random order, the fractional ranks
of all sources are merged into one order, and that order is cut into shards of
equal length. Ranks over a source of any size come from many small windows plus
the row counts before each, so no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright.llm.tables import read_table, written

ROWS_PER_WINDOW = 100_000
LEAST_WINDOWS = 256


def interleave_sources(
    docs: DataFrame,
    shards: int = 16,
    seed: int = 20_240_501,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Every document's shard and its slot there, with each source spread evenly.

    Shard sizes differ by at most one row, and slots count from 0 without gaps. In
    each shard a source has its share of all rows, give or take a few; a
    source with few rows starts at a random place, so small sources spread too.
    Returns one row per input row with the id, ``size`` (UTF-8 bytes of the text
    plus one), ``text_crc32``, ``shard`` and ``slot``. NULL texts are empty, rows
    without a source form one source, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written(
        docs.select(
            F.col(id_col).alias("_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("_source"),
        ).withColumn("_h", F.xxhash64(F.lit(seed), "_id", "text_crc32")),
        "shard-rows",
    )
    n = rows.count()
    windows = max(LEAST_WINDOWS, n // ROWS_PER_WINDOW)
    order = [F.col(c) for c in ("_h", "_id", "text_crc32", "size")]

    rows = rows.withColumn("_part", F.pmod("_h", F.lit(windows)))
    parts = rows.groupBy("_source", "_part").agg(F.count(F.lit(1)).alias("_n"))
    by_source = Window.partitionBy("_source")
    before = by_source.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = parts.select(
        "_source", "_part", (F.sum("_n").over(before) - F.col("_n")).alias("_before"), F.sum("_n").over(by_source).alias("_all")
    )
    start = (F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1_000_003)) + 0.5) / 1_000_003
    rank = F.row_number().over(Window.partitionBy("_source", "_part").orderBy(*order))
    spread = (
        rows.withColumn("_rank", rank)
        .join(parts, ["_source", "_part"])
        .withColumn("_at", (F.col("_before") + F.col("_rank") - start) / F.col("_all"))
        .withColumn("_stretch", F.least(F.floor(F.col("_at") * windows), F.lit(windows - 1)))
        .select("_id", "size", "text_crc32", "_source", "_h", "_at", "_stretch")
    )
    stretches = spread.groupBy("_stretch").agg(F.count(F.lit(1)).alias("_n"))
    ahead = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = stretches.select("_stretch", (F.sum("_n").over(ahead) - F.col("_n")).alias("_ahead"))
    place = F.row_number().over(Window.partitionBy("_stretch").orderBy("_at", "_source", *order)) - 1
    placed = spread.withColumn("_place", place).join(stretches, "_stretch").withColumn("_place", F.col("_ahead") + F.col("_place"))
    shard = F.expr(f"_place * {shards} div {max(n, 1)}")
    return placed.withColumn("shard", shard.cast("int")).select(
        F.col("_id").alias(id_col),
        "size",
        "text_crc32",
        "shard",
        (F.col("_place") - F.expr(f"(shard * {n}L + {shards - 1}) div {shards}")).cast("long").alias("slot"),
    )


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts and equal mixture."""
    return interleave_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
