"""Comma-separated text: typed reads and single-file report writes.

Both directions use the same dialect, so a written table reads back unchanged:
RFC 4180 quoting (a quote inside a value is doubled), no trimming of leading or
trailing blanks, NULL written as an empty field and an empty string as ``""``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Read quoted empty fields as this private-use marker, so they can be told
# apart from empty (NULL) fields and turned back into empty strings.
_EMPTY_MARK = "\ue000"

_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read header CSV files with a fixed schema, binding columns by position.

    ``mode='PERMISSIVE'`` turns values that do not fit their type into NULL;
    ``'FAILFAST'`` stops the job on the first such value instead.
    """
    options = dict(_DIALECT)
    options["emptyValue"] = _EMPTY_MARK
    raw = (
        spark.read.schema(schema)
        .options(**options)
        .option("multiLine", "true")
        .option("enforceSchema", "true")
        .option("mode", mode)
        .csv(path)
    )
    return _with_empty_strings(raw)


def _with_empty_strings(raw: DataFrame) -> DataFrame:
    """Marked fields turned back into empty strings."""
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in raw.schema.fields
        ]
    )


def is_csv(path: str) -> bool:
    """Whether ``path`` names CSV files, plain or compressed with gzip."""
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV files with every column as text, named by the header."""
    options = _DIALECT | {"emptyValue": _EMPTY_MARK, "multiLine": "true"}
    return _with_empty_strings(spark.read.options(**options).csv(path))


def write_csv_files(df: DataFrame, path: str) -> None:
    """Write a table as header CSV part files (one per partition), replacing the folder."""
    df.write.mode("overwrite").options(**_DIALECT).csv(path)


def write_single_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column] | None = None,
) -> None:
    """Write a report as exactly one CSV file with a header into ``path``.

    The folder is replaced whole, so no file of an earlier or failed run remains.
    Reports are aggregates of bounded size, so one writer task is enough; with
    ``order_by`` the rows are sorted inside that task and the file is in order
    (ascending sorts put NULL first).
    """
    single = df.repartition(1)
    if order_by:
        single = single.sortWithinPartitions(*order_by)
    single.write.mode("overwrite").options(**_DIALECT).csv(path)
