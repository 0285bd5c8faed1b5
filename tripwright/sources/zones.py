"""Zone lookup source: H3 cell number to zone and borough."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripwright.functions.columns import cell_to_hex
from tripwright.sources.csv import is_csv, read_csv_typed

# Schema of the lookup when it is read from text files.
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("h3_index", T.LongType()),
        T.StructField("zone", T.StringType()),
        T.StructField("borough", T.StringType()),
    ]
)


def read_zone_cells(spark: SparkSession, path: str) -> DataFrame:
    """Raw lookup rows: ``h3_index bigint, zone, borough``, from Parquet or a ``.csv`` path.

    CSV columns are bound by position; a cell that is not a whole number is NULL.
    """
    if is_csv(path):
        return read_csv_typed(spark, path, ZONE_SCHEMA)
    return spark.read.parquet(path)


def zone_lookup(zone_cells: DataFrame) -> DataFrame:
    """The lookup keyed the way trips carry cells: ``zone, borough, h3_index_hex``.

    Labels are copied as stored. Repeated cells stay repeated, so a trip whose
    cell is listed k times joins k rows, and a NULL cell joins nothing.
    """
    return zone_cells.select("zone", "borough", cell_to_hex("h3_index").alias("h3_index_hex"))
