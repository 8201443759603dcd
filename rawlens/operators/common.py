"""Small plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_percent(part: Column, total: Column, scale: int = 2) -> Column:
    """``100 * part / total`` rounded to ``scale`` decimals, halves away from zero.

    Integer arithmetic keeps it exact (64-bit overflow raises an error under
    ANSI mode rather than giving a wrong figure); a zero total gives NULL.
    The result is a double.
    """
    unit = 10 ** scale
    numerator = part.cast("bigint") * F.lit(200 * unit) + total.cast("bigint")
    denominator = total.cast("bigint") * F.lit(2)
    whole = (numerator - numerator % denominator) / denominator
    return F.when(total > 0, whole / F.lit(float(unit)))


def rows_of_structs(*structs: Column) -> Column:
    """Turn one row of aggregates into one output row per struct."""
    return F.inline(F.array(*structs))
