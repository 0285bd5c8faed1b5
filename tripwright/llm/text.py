"""Column expressions for splitting and normalising text.

White space means the six ASCII characters tab, line feed, vertical tab, form
feed, carriage return and blank; letters are folded for A to Z only, so the
result does not depend on a locale.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = "\t\n\x0b\x0c\r "


def fold_case(text: Column) -> Column:
    """``text`` with the letters A to Z in lower case and all others unchanged."""
    return F.translate(text, UPPER, UPPER.lower())


def lines(text: Column) -> Column:
    """The lines of ``text``, split at line feeds; NULL and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """``line`` without white space at its ends and in lower case."""
    return fold_case(F.btrim(line, F.lit(BLANKS)))


def words(text: Column) -> Column:
    """The words of ``text``: its longest runs without white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", -1), "")


def fingerprint(value: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes, so that different values don't meet even among trillions."""
    return F.xxhash64(value), F.xxhash64(F.lit("second"), value)


def using(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once per row, however often ``then`` names it."""
    return F.transform(F.array(value), then)[0]
