"""Trip records source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The full column list of a delivered trip record, in file order.
TRIP_COLUMNS = [
    "taxi_id",
    "vendor_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "payment_type",
    "pickup_h3_index",
    "dropoff_h3_index",
]

# The expected schema of a trip record file, used for streaming reads and CSV.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("taxi_id", T.IntegerType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("pickup_h3_index", T.StringType()),
        T.StructField("dropoff_h3_index", T.StringType()),
    ]
)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIMESTAMP = (T.TimestampType, T.TimestampNTZType)

# The columns the jobs rely on and the kind of type each must have.
REQUIRED_TRIP_COLUMNS = {
    "taxi_id": ("an integer", _INTEGRAL),
    "tpep_pickup_datetime": ("a timestamp", _TIMESTAMP),
    "trip_distance": ("a numeric", (T.NumericType,)),
    "fare_amount": ("a numeric", (T.NumericType,)),
    "pickup_h3_index": ("a string", (T.StringType,)),
    "dropoff_h3_index": ("a string", (T.StringType,)),
}


class TripSchemaError(ValueError):
    """The trip input lacks a required column or has it with the wrong type."""


def check_trip_schema(schema: T.StructType) -> None:
    """Fail with a message naming the column when a required column is missing
    or has the wrong kind of type. Reads only the schema, starts no job."""
    fields = {f.name: f.dataType for f in schema.fields}
    for name, (kind, accepted) in REQUIRED_TRIP_COLUMNS.items():
        if name not in fields:
            raise TripSchemaError(f"trip input has no column {name!r}; it must be {kind} column")
        if not isinstance(fields[name], accepted):
            raise TripSchemaError(
                f"trip column {name!r} has type {fields[name].simpleString()}; it must be {kind} column"
            )


def read_trips(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read trip records from Parquet and check their schema before any work.

    The schema comes from the Parquet footers, so the check costs no job. The
    scan is lazy: later filters and projections reach it as pushed filters and a
    pruned read schema.
    """
    paths = [path] if isinstance(path, str) else list(path)
    trips = spark.read.parquet(*paths)
    check_trip_schema(trips.schema)
    return trips
