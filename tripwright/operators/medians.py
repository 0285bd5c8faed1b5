"""Medians that borrow from coarser groups where data is thin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.operators.sketches import QUANTILE_ACCURACY
from tripwright.sources.storage import new_job_folder

#: A group's own median counts as much as its coarser group's once it has this many rows.
BORROWED_ROWS = 20


def distance_step(longest: float, miles: str = "trip_distance") -> Column:
    """A distance as a whole number of steps, each about a twelfth longer than the last; NULL above ``longest`` miles or at 0 and less."""
    usable = (F.col(miles) > 0) & (F.col(miles) <= longest)
    return F.when(usable, F.round(F.log(F.col(miles) + 0.5) * 12)).cast("int")


class LayeredMedians:
    """The (approximate) median of a value in ever finer groups, each drawn towards that of the next coarser one.

    ``layers`` names the columns that each layer adds to the keys of the one before;
    the first layer is the median of all rows. All layers come from one pass over the
    rows and are kept in one small written table, so the keys must have few values.
    """

    def __init__(self, rows: DataFrame, value: Column, layers: list[list[str]], default: float) -> None:
        self.keys = [sum(layers[:k], []) for k in range(len(layers) + 1)]
        names = self.keys[-1]
        learned = rows.select(*names, value.alias("_value")).where(F.col("_value").isNotNull())
        sets = [[F.col(c) for c in keys] for keys in self.keys]
        medians = learned.groupingSets(sets, *[F.col(c) for c in names]).agg(
            F.grouping_id().alias("_layer"), F.percentile_approx("_value", 0.5, QUANTILE_ACCURACY).alias("_median"), F.count(F.lit(1)).alias("_rows")
        )
        path = new_job_folder(rows.sparkSession, "medians")
        medians.write.parquet(path)
        self._table = rows.sparkSession.read.schema(medians.schema).parquet(path)
        self._default = default

    def estimate(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with the estimate for their keys as ``name``; a key that is new or NULL falls back to the layers that know it."""
        estimate, names = F.lit(self._default), self.keys[-1]
        drop = []
        for k, keys in enumerate(self.keys):
            layer = 2 ** (len(names) - len(keys)) - 1  # one bit for each key left out, the last ones first
            columns = [F.col(c).alias(f"_{k}_{c}") for c in keys] + [F.col(c).alias(f"_{k}{c}") for c in ("_median", "_rows")]
            part = F.broadcast(self._table.where(F.col("_layer") == layer).select(columns))
            match = F.lit(True)
            for c in keys:
                match = match & F.col(c).eqNullSafe(F.col(f"_{k}_{c}"))
            rows = rows.join(part, match, "left")
            own, n = F.col(f"_{k}_median"), F.coalesce(F.col(f"_{k}_rows"), F.lit(0))
            if k:
                estimate = (F.coalesce(own, F.lit(0.0)) * n + estimate * BORROWED_ROWS) / (n + BORROWED_ROWS)
            else:
                estimate = F.coalesce(own, estimate)
            drop += part.columns
        return rows.withColumn(name, estimate).drop(*drop)
