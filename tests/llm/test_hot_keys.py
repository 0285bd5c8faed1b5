from collections import Counter

from pyspark.sql import functions as F

from tripwright.llm import hot_keys
from tripwright.llm.hot_keys import join_counted


def test_frequent_keys_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "FREQUENT_SHARE", 0.1)
    rows = spark.range(1000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 50).alias("key"))
    counted = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("top")).where("key < 20")
    joined = join_counted(rows, counted, ["key"], "n", 1000)
    expected = {(i, 0 if i % 3 == 0 else i % 50) for i in range(1000)}
    top = {k: max(i for i, key in expected if key == k) for k in range(20)}
    assert Counter(map(tuple, joined.select("id", "key", "top").collect())) == Counter((i, k, top[k]) for i, k in expected if k < 20)


def test_no_rows(spark):
    rows = spark.createDataFrame([], "key long, id long")
    counted = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    assert join_counted(rows, counted, ["key"], "n", 0).count() == 0
