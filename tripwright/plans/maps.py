"""Trip ends on the H3 grid, for maps at every zoom level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.plans.pipeline import clean_trips_in
from tripwright.plans.sql_base import CLEAN_TRIPS_CTE, with_ctes

#: Trips carry cells of this H3 resolution.
FINEST = 9
CELL_PATTERN = r"^89[0-9a-fA-F]{13}\z"


def parent_cell(cell: Column, resolution: Column) -> Column:
    """The cell of a coarser ``resolution`` that contains ``cell``, both as numbers.

    An H3 index has its resolution in bits 52 to 55 and then 15 digits of three bits,
    one per resolution; digits finer than the cell's own are 7.
    """
    unused = F.pow(F.lit(8), 15 - resolution).cast("long") - 1
    own_bits = cell.bitwiseAND(F.lit(~(0xF << 52)))
    return own_bits.bitwiseOR(resolution.cast("long") * (1 << 52)).bitwiseOR(unused)


def heatmap(trips: DataFrame) -> DataFrame:
    """``resolution, cell, pickups, dropoffs`` for every H3 cell, from resolution 0 to 9.

    Ends whose text isn't a cell of resolution 9, in upper or lower case, are left
    out; the other end of such a trip still counts. Ends are counted per finest cell
    first, so only one row per such cell is taken to the other resolutions.
    """
    def end(cell: str, pickups: int, dropoffs: int) -> Column:
        return F.struct(F.lower(cell).alias("cell"), F.lit(pickups).alias("pickups"), F.lit(dropoffs).alias("dropoffs"))

    totals = [F.sum(c).alias(c) for c in ("pickups", "dropoffs")]
    finest = (
        trips.select(F.inline(F.array(end("pickup_h3_index", 1, 0), end("dropoff_h3_index", 0, 1))))
        .where(F.col("cell").rlike(CELL_PATTERN))
        .groupBy("cell")
        .agg(*totals)
    )
    return (
        finest.withColumn("resolution", F.explode(F.sequence(F.lit(0), F.lit(FINEST))))
        .withColumn("cell", F.lower(F.hex(parent_cell(F.conv("cell", 16, 10).cast("long"), F.col("resolution")))))
        .groupBy("resolution", "cell")
        .agg(*totals)
    )


# Works on the text of the cells, bit by bit.
CELL_HEATMAP_SQL = with_ctes(CLEAN_TRIPS_CTE, """
ends AS (
    SELECT lower(pickup_h3_index) AS cell, 1 AS pickups, 0 AS dropoffs FROM clean
    UNION ALL SELECT lower(dropoff_h3_index), 0, 1 FROM clean
),
counted AS (
    SELECT cell, sum(pickups) AS pickups, sum(dropoffs) AS dropoffs FROM ends
    WHERE regexp_full_match(cell, '89[0-9a-f]{13}') GROUP BY cell
),
bits AS (SELECT *, bin(CAST('0x' || cell AS UBIGINT)) AS bits FROM counted),
zoomed AS (
    SELECT r AS resolution, pickups, dropoffs,
           left(bits, 4) || right(bin(16 + r), 4) || substr(bits, 9, 7 + 3 * r) || repeat('1', 45 - 3 * r) AS bits
    FROM bits, range(10) AS levels(r)
)""", """
SELECT CAST(resolution AS INTEGER) AS resolution, right(lower(hex(from_binary('0000' || bits))), 15) AS cell,
       CAST(sum(pickups) AS BIGINT) AS pickups, CAST(sum(dropoffs) AS BIGINT) AS dropoffs
FROM zoomed GROUP BY 1, 2
""")


def cell_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups and dropoffs of the clean trips per H3 cell at every zoom level."""
    return heatmap(clean_trips_in(spark, data_dir))
