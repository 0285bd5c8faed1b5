"""Tables that are kept current by replacing whole partitions.

Both kinds rely on Spark's dynamic partition overwrite: a write replaces the
partitions it has rows for and leaves the others alone. Doing the same step again
gives the same table, so a job that was stopped is simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def replace_partitions(rows: DataFrame, path: str, by: str) -> None:
    """Write ``rows`` to the table at ``path``, in place of its partitions with the same values of ``by``."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ended."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(mark)


class BatchCounts:
    """Counts and sums per key, kept as one partition for each batch of input.

    A batch that arrives again, as after a restart, replaces its own partition.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> None:
        self._spark, self._path, self._schema, self._keys = spark, path, schema, keys

    def put(self, batch: str | int, counts: DataFrame) -> None:
        """Keep the counts of one batch."""
        replace_partitions(counts.withColumn("_batch", F.lit(f"batch {batch}")), self._path, "_batch")

    def total(self) -> DataFrame:
        """The sums over all batches, with the columns of one."""
        measures = [f for f in self._schema if f.name not in self._keys]
        stored = self._spark.read.schema(T.StructType([*self._schema, T.StructField("_batch", T.StringType())])).parquet(self._path)
        sums = stored.groupBy(*self._keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in measures])
        return sums.select(self._schema.names)


class TripBuckets:
    """A trip table in partitions by a hash of the taxi id, from which taxis can be erased.

    Erasing rewrites the partitions of those taxis only: what stays is written to a
    staging table first and replaces them from there. Whoever opens the table after
    a stop in between ends that step. No old file stays behind.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, buckets: int = 64) -> None:
        """``buckets`` is fixed for the life of a table; a batch of requests rewrites about one for each taxi in it."""
        self._spark, self._schema, self._buckets = spark, schema, buckets
        self._trips, self._staged, self._log = (f"{root.rstrip('/')}/{name}" for name in ("trips", "staged", "applied"))
        if is_written(spark, self._staged):
            self._publish()

    def exists(self) -> bool:
        return is_written(self._spark, self._trips)

    def bucket(self, taxi: str = "taxi_id") -> Column:
        return F.pmod(F.xxhash64(F.col(taxi)), F.lit(self._buckets)).cast("int")

    def _read(self, path: str) -> DataFrame:
        return self._spark.read.schema(T.StructType([*self._schema, T.StructField("_bucket", T.IntegerType())])).parquet(path)

    def read(self) -> DataFrame:
        return self._read(self._trips).drop("_bucket")

    def read_buckets(self, buckets: list[int]) -> DataFrame:
        return self._read(self._trips).where(F.col("_bucket").isin(buckets)).drop("_bucket")

    def create(self, trips: DataFrame) -> None:
        """Make ``trips`` the table."""
        rows = trips.select(self._schema.names).withColumn("_bucket", self.bucket())
        # a very active taxi's partition is split over several writers
        rows.hint("rebalance", "_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(self._trips)

    def replace(self, buckets: list[int], rows: DataFrame) -> None:
        """Make ``rows`` the content of ``buckets``."""
        staged = rows.select(self._schema.names).withColumn("_bucket", self.bucket()).write.mode("overwrite")
        staged.option("partitionOverwriteMode", "static").partitionBy("_bucket").parquet(self._staged)
        left = {r["_bucket"] for r in self._read(self._staged).select("_bucket").distinct().collect()}
        self._publish()
        nothing = self._spark.createDataFrame([], self._schema)
        for bucket in set(buckets) - left:  # an overwrite without rows would leave them as they are
            nothing.write.mode("overwrite").parquet(f"{self._trips}/_bucket={bucket}")

    def _publish(self) -> None:
        # staged files hold one bucket each, so their rows needn't be shuffled to write few files
        staged = self._read(self._staged)
        replace_partitions(staged, self._trips, "_bucket")
        staged.limit(0).write.mode("overwrite").parquet(self._staged)

    def applied(self) -> DataFrame:
        """The ids of all requests that have been carried out."""
        if not is_written(self._spark, self._log):
            return self._spark.createDataFrame([], "request_id long")
        return self._spark.read.schema("request_id long").parquet(self._log)

    def record(self, requests: DataFrame) -> None:
        """Note that ``requests`` have been carried out."""
        requests.select("request_id").write.mode("append").parquet(self._log)
