"""Column expressions shared by the operators (all built from Spark's own functions)."""

from rawlens.functions.columns import col, quote
from rawlens.functions.text import (
    added_date,
    duration_unit,
    duration_value,
    is_misplaced_duration,
    is_padded,
    split_list,
    strip_spaces,
    text_shape,
)

__all__ = [
    "added_date",
    "col",
    "duration_unit",
    "duration_value",
    "is_misplaced_duration",
    "is_padded",
    "quote",
    "split_list",
    "strip_spaces",
    "text_shape",
]
