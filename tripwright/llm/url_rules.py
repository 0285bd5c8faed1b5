"""Allow and block rules for URLs, matched by a sorted sweep.

A host is turned around (``www.example.com`` becomes ``com.example.www.``), so a
rule for a host and its subdomains covers one interval of the sorted keys. URLs
and rules are dealt out by key range and sorted together; one pass over each range
keeps a stack of the rules whose interval is open.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.llm.tables import read_table
from tripwright.llm.text import fold_case

ROWS_PER_RANGE = 500_000
SAMPLE_PER_RANGE = 30
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return fold_case(F.regexp_extract(_after_scheme(url), "^([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.char_length(url))).otherwise(F.lit(""))


def turned_host(host: Column) -> Column:
    """The labels of ``host`` from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.", -1)), "."), F.lit("."))


class OpenRules:
    """The rules whose host interval holds the current key, outermost first."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def move_to(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, key: str, path: str, rule: str, verdict: str) -> None:
        self.move_to(key)
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}))
        known = self.stack[-1][1].get(path)
        if known is None or verdict == "block":
            self.stack[-1][1][path] = (rule, verdict)

    def longest(self, key: str, path: str) -> tuple[str, str] | None:
        """The longest rule whose path starts ``path``; of two as long, the one with the longer host."""
        self.move_to(key)
        best = None
        for _, paths in self.stack:
            for size in sorted({len(p) for p in paths}, reverse=True):
                if size <= len(path) and (found := paths.get(path[:size])):
                    if best is None or len(found[0]) >= len(best[0]):
                        best = found
                    break
        return best


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """The verdict of the longest fitting rule on every URL.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (``allow`` or
    ``block``). A rule fits its host and all subdomains where the URL's path starts
    with the rule's. ``default`` holds where none fits. Returns one row per input
    row: the id, ``host``, ``path``, ``rule`` (host and path, or NULL) and
    ``verdict``. A URL that is NULL or has no ``://`` has an empty host and path
    and no rule. Of two equal rules that disagree, the blocking one holds; rules
    with a NULL in any column or an empty host are left out.
    """
    urls = pages.select(
        F.col(id_col).alias("id"),
        url_host(F.col(url_col)).alias("host"),
        url_path(F.col(url_col)).alias("path"),
        F.xxhash64(id_col, url_col).alias("tie"),
    ).withColumn("key", turned_host(F.col("host")))
    n = urls.count()
    borders = _borders(urls, n)

    @F.pandas_udf("int")
    def range_of(key: pd.Series, tie: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(borders, x) for x in zip(key, tie)], dtype="int32")

    # a rule goes to every range that its interval touches
    kept = rules.dropna(subset=["host", "path", "verdict"]).where(F.col("host") != "").select(
        fold_case(F.col("host")).alias("host"), "path", "verdict"
    )
    first, last = F.lit(-(2**63)), F.lit(2**63 - 1)
    rule_rows = (
        kept.withColumn("key", turned_host(F.col("host")))
        .withColumn("range", F.explode(F.sequence(range_of("key", first), range_of(F.concat("key", F.lit("\U0010ffff")), last))))
        .select("range", "key", F.lit(0).alias("kind"), F.lit(None).cast(urls.schema["id"].dataType).alias("id"), "host", "path", "verdict")
    )
    url_rows = urls.select(
        range_of("key", "tie").alias("range"), "key", F.lit(1).alias("kind"), "id", "host", "path", F.lit(None).cast("string").alias("verdict")
    )
    schema = T.StructType(
        [T.StructField(id_col, urls.schema["id"].dataType)]
        + [T.StructField(c, T.StringType()) for c in ("host", "path", "rule", "verdict")]
    )

    def sweep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rules, current = OpenRules(), None
        for batch in batches:
            columns = batch.to_pydict()
            found: list[tuple[str | None, str]] = []
            picked: list[int] = []
            for i, (part, key, kind, host, path, verdict) in enumerate(
                zip(*(columns[c] for c in ("range", "key", "kind", "host", "path", "verdict")))
            ):
                if part != current:
                    open_rules, current = OpenRules(), part
                if kind == 0:
                    open_rules.add(key, path, host + path, verdict)
                else:
                    found.append(open_rules.longest(key, path) or (None, default))
                    picked.append(i)
            out = batch.take(pa.array(picked, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [out["id"], out["host"], out["path"], pa.array([r for r, _ in found], pa.string()), pa.array([v for _, v in found], pa.string())],
                names=[id_col, "host", "path", "rule", "verdict"],
            )

    return (
        rule_rows.unionByName(url_rows)
        .repartition("range")
        .sortWithinPartitions("range", "key", "kind")
        .mapInArrow(sweep, schema)
    )


def _borders(urls: DataFrame, n: int) -> list[tuple[str, int]]:
    """Keys that cut the sorted URLs into ranges of similar size; a busy host is cut as often as it needs.

    They come from a sample of a few dozen keys per range and only set which task
    does which work.
    """
    spark = urls.sparkSession
    ranges = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), n // ROWS_PER_RANGE)
    share = min(1.0, SAMPLE_PER_RANGE * ranges / max(n, 1))
    seen = sorted((r["key"], r["tie"]) for r in urls.sample(share, seed=7).select("key", "tie").collect())
    return [seen[len(seen) * k // ranges] for k in range(1, ranges)] if len(seen) >= ranges else []


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
