"""Text expressions for raw catalogue values.

Trimming follows SQL ``TRIM``: only the space U+0020 is removed, so tabs,
line breaks and no-break spaces at either end are kept and never count as
padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names in calendar order, as written in ``date_added``.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

# Patterns end in \z: Java's $ would also accept a value ending in a line break.
_DATE_PATTERN = r"(?i)^(" + "|".join(MONTH_NAMES) + r") ([0-9]{1,2}), ([0-9]{4})\z"
_DURATION_PATTERN = r"(?i)^([0-9]+) (min|seasons?)\z"
_MINUTES_PATTERN = r"(?i)^[0-9]+ min\z"


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.trim(c)


def is_padded(c: Column) -> Column:
    """True when the value starts or ends with U+0020; false for NULL and ''."""
    return F.coalesce(c != F.trim(c), F.lit(False))


def starts_with_space(c: Column) -> Column:
    return F.coalesce(c.startswith(" "), F.lit(False))


def ends_with_space(c: Column) -> Column:
    return F.coalesce(c.endswith(" "), F.lit(False))


def split_list(c: Column) -> Column:
    """Comma-separated text as an array of trimmed, non-empty pieces, in order.

    NULL gives NULL; a stray trailing comma gives no empty piece.
    """
    pieces = F.transform(F.split(c, ","), lambda p: F.trim(p))
    return F.filter(pieces, lambda p: p != F.lit(""))


def text_shape(c: Column) -> Column:
    """Every Unicode letter becomes 'a' and every digit 0-9 becomes '9'."""
    return F.regexp_replace(F.regexp_replace(c, r"\p{L}", "a"), "[0-9]", "9")


def added_date(c: Column) -> Column:
    """Parse 'September 25, 2021' (month name in any case) to a date.

    Leading and trailing spaces are ignored. Text of another shape, or naming
    a day that does not exist, gives NULL.
    """
    s = F.trim(c)
    month = F.regexp_extract(s, _DATE_PATTERN, 1)
    day = F.regexp_extract(s, _DATE_PATTERN, 2)
    year = F.regexp_extract(s, _DATE_PATTERN, 3)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.lower(month))
    iso = F.concat_ws("-", year, month_no.cast("string"), day)
    return F.when(s.rlike(_DATE_PATTERN), F.try_to_date(iso, "y-M-d"))


def duration_value(c: Column) -> Column:
    """The number of '90 min' or '3 Seasons' (unit case ignored), else NULL."""
    s = F.trim(c)
    return F.when(s.rlike(_DURATION_PATTERN), F.regexp_extract(s, _DURATION_PATTERN, 1).try_cast("bigint"))


def duration_unit(c: Column) -> Column:
    """'min' or 'season' for a well-formed duration, else NULL."""
    s = F.trim(c)
    unit = F.lower(F.regexp_extract(s, _DURATION_PATTERN, 2))
    return F.when(s.rlike(_DURATION_PATTERN), F.when(unit == "min", F.lit("min")).otherwise(F.lit("season")))


def is_misplaced_duration(c: Column) -> Column:
    """True when a rating holds a film length such as '84 min'."""
    return F.coalesce(F.trim(c).rlike(_MINUTES_PATTERN), F.lit(False))
