"""Table reconciliation: multiset difference and equality of two tables.

For a difference, both sides are tagged +1 and -1, unioned and counted per distinct row in one
aggregation, so each row's multiplicity on both sides is known after a single
shuffle of partial counts. Grouping compares NULL equal to NULL and NaN equal
to NaN. Column order never matters; column names must agree.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.functions.columns import row_hashes

NESTED = (T.ArrayType, T.MapType, T.StructType, T.VariantType)

# Rows replicated per generated batch when a difference is expanded back into
# copies; keeps every generated array small even for a row repeated billions of times.
REPLICATION_CHUNK = 10_000


class ColumnMismatch(ValueError):
    """The two tables do not have the same column names."""


def _check_names(left: DataFrame, right: DataFrame) -> None:
    if sorted(left.columns) != sorted(right.columns):
        raise ColumnMismatch(
            f"column names differ: left has {sorted(left.columns)}, right has {sorted(right.columns)}"
        )


def _tagged(left: DataFrame, right: DataFrame, name: str) -> DataFrame:
    """All rows of both tables, with 1 in ``name`` for those of ``left`` and -1 for the others."""
    return left.withColumn(name, F.lit(1)).unionByName(right.withColumn(name, F.lit(-1)))


def together(rows: DataFrame) -> DataFrame:
    """``rows`` shuffled so that equal ones meet, for a grouping by all columns.

    Floating-point columns don't count here, because 0.0 and -0.0 would part.
    """
    keys = [name for name, kind in rows.dtypes if "double" not in kind and "float" not in kind]
    return rows.repartition(*keys) if keys else rows


def multiplicity_difference(left: DataFrame, right: DataFrame, name: str = "_delta") -> DataFrame:
    """Distinct rows with ``name`` = (copies in left) - (copies in right), non-zero only."""
    _check_names(left, right)
    return (
        _tagged(left, right, name)
        .groupBy(*left.columns)
        .agg(F.sum(name).cast("long").alias(name))
        .where(F.col(name) != 0)
    )


def replicate_rows(df: DataFrame, copies: str) -> DataFrame:
    """Each row repeated ``copies`` times (the column is dropped).

    Expansion runs in two steps, chunks then rows within a chunk, so no single
    generated array exceeds ``REPLICATION_CHUNK`` entries times the chunk count.
    """
    chunks = F.ceil(F.col(copies) / F.lit(REPLICATION_CHUNK)).cast("long")
    with_chunk = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
    in_chunk = F.least(
        F.lit(REPLICATION_CHUNK).cast("long"), F.col(copies) - F.col("_chunk") * REPLICATION_CHUNK
    )
    return (
        with_chunk.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), in_chunk)))
        .drop("_chunk", "_copy", copies)
    )


def table_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows one table has more often than the other, ``|a - b|`` copies each.

    ``side`` is 'left' when the left table has the row more often, else 'right'.
    Columns follow the left table's order after ``side``.
    """
    delta = multiplicity_difference(left, right)
    sided = delta.select(
        F.when(F.col("_delta") > 0, F.lit("left")).otherwise(F.lit("right")).alias("side"),
        *left.columns,
        F.abs(F.col("_delta")).alias("_copies"),
    )
    return replicate_rows(sided, "_copies")


def tables_equal(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row ``equal``: same column names and every row equally often on both sides.

    No row is shuffled: each side adds up the 128 bits of its rows' hashes in pieces of
    22 bits, so that sums fit for a trillion rows. Equal tables have equal sums; others
    have them with a chance of about 1 in 2^128. Tables with nested columns are
    compared row by row.
    """
    if sorted(left.columns) != sorted(right.columns):
        return left.sparkSession.range(1).select(F.lit(False).alias("equal"))
    if any(isinstance(f.dataType, NESTED) for f in left.schema.fields + right.schema.fields):
        return multiplicity_difference(left, right).agg((F.count(F.lit(1)) == 0).alias("equal"))
    rows = _tagged(left, right, "_side")
    hashed = rows.select("_side", *[h.alias(f"_{k}") for k, h in enumerate(row_hashes(rows.drop("_side")))])
    sums = [F.sum(F.col("_side") * F.shiftrightunsigned(h, bits).bitwiseAND(0x3FFFFF)) for h in ("_0", "_1") for bits in (0, 22, 44)]
    return hashed.agg(F.coalesce(reduce(and_, [s == 0 for s in sums]), F.lit(True)).alias("equal"))
