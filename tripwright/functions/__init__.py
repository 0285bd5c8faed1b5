"""Column expressions shared by the operators."""

from tripwright.functions.columns import (
    cell_to_hex,
    distance_bin,
    hour_of_day,
    parse_int_id,
    pickup_date,
    strip_blanks,
    wall_clock,
)

__all__ = [
    "cell_to_hex",
    "distance_bin",
    "hour_of_day",
    "parse_int_id",
    "pickup_date",
    "strip_blanks",
    "wall_clock",
]
