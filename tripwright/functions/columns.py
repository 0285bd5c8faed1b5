"""Column expressions.

All of them are built from ``pyspark.sql.functions`` so they stay inside the JVM
and whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters removed around submitted taxi ids: space, tab, carriage return, line feed.
ID_BLANKS = " \t\r\n"

# An id is an optional sign followed by ASCII digits only.
INT_ID_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(value: str | _dt.datetime) -> Column:
    """A wall-clock instant (``timestamp_ntz``) literal.

    Comparing an NTZ column against an NTZ literal keeps the comparison free of
    any session time zone and lets Parquet push the bound down to the scan.
    """
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def as_wall_clock(c: str | Column) -> Column:
    """Cast a pickup column to ``timestamp_ntz``.

    Parquet trips already hold NTZ values (a no-op); strings are parsed, so
    ``min``/``max`` never compare timestamps as text.
    """
    return _col(c).cast("timestamp_ntz")


def hour_start(c: str | Column = "tpep_pickup_datetime") -> Column:
    """The wall-clock time cut to its whole hour."""
    return F.to_date(_col(c)).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(_col(c)))


def micros_of_day(c: str | Column) -> Column:
    """Microseconds since midnight on the wall clock, whatever the session's time zone."""
    seconds = F.extract(F.lit("SECOND"), _col(c))  # with its fraction
    return (F.hour(_col(c)) * 3600 + F.minute(_col(c)) * 60).cast("long") * 1_000_000 + (seconds * 1_000_000).cast("long")


def wall_micros(c: str | Column) -> Column:
    """Microseconds from the start of 1970 to a wall-clock time, all days being 24 hours long."""
    return F.unix_date(F.to_date(_col(c))).cast("long") * 86_400_000_000 + micros_of_day(c)


def distance_bin(c: str | Column = "trip_distance") -> Column:
    """Whole-mile distance bin: round half away from zero, then to int.

    ``round`` (HALF_UP on the magnitude) maps 0.49 to 0, 0.5 to 1, 2.5 to 3.
    NaN, infinities and values outside the int range become NULL through
    ``try_cast`` instead of failing the job under ANSI mode.
    """
    return F.round(_col(c), 0).try_cast("int")


def cell_to_hex(c: str | Column = "h3_index") -> Column:
    """H3 cell number to the lower-case hex text trips carry (no prefix, no padding).

    Negative numbers come out in 64-bit two's complement, NULL stays NULL.
    """
    return F.lower(F.hex(_col(c)))


def hour_of_day(c: str | Column = "tpep_pickup_datetime") -> Column:
    """Two-digit wall-clock hour, '00' to '23'.

    ``hour`` reads the field directly from an NTZ value, so the result does not
    depend on the session time zone (``date_format`` would convert first).
    """
    return F.lpad(F.hour(as_wall_clock(c)).cast("string"), 2, "0")


def pickup_date(c: str | Column = "tpep_pickup_datetime") -> Column:
    """Wall-clock calendar date of a pickup."""
    return F.to_date(as_wall_clock(c))


def strip_blanks(c: str | Column) -> Column:
    """Remove surrounding spaces, tabs, carriage returns and line feeds."""
    return F.btrim(_col(c), F.lit(ID_BLANKS))


def parse_int_id(c: str | Column) -> Column:
    """Free-text id to int: optional sign and ASCII digits within int range, else NULL."""
    text = strip_blanks(c)
    return F.when(text.rlike(INT_ID_PATTERN), text.try_cast("int"))


def id_rejection_reason(c: str | Column) -> Column:
    """Why a free-text id does not parse: 'missing', 'out_of_range' or 'malformed'.

    NULL when the id is valid.
    """
    text = strip_blanks(c)
    return (
        F.when(text.isNull() | (text == ""), F.lit("missing"))
        .when(text.rlike(INT_ID_PATTERN) & text.try_cast("int").isNull(), F.lit("out_of_range"))
        .when(~text.rlike(INT_ID_PATTERN), F.lit("malformed"))
    )


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Division that yields NULL for a zero or NULL divisor instead of failing."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator))


def row_hashes(rows: DataFrame) -> list[Column]:
    """Two 64-bit hashes that together tell rows without nested columns apart.

    As in a GROUP BY, NULL equals NULL, NaN equals NaN and 0.0 equals -0.0.
    """
    # a hash passes over NULL, so each value comes with whether it is missing
    values = [v for c in rows.columns for v in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(F.lit(seed), *values) for seed in (1, 2)]
