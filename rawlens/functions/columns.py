"""Safe references to caller-supplied column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Back-tick quote a column name so keywords, dots and spaces stay literal.

    ``cast``, ``a.b`` and ``a b`` are ordinary column names here; a back tick
    inside the name is doubled.
    """
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """``F.col`` for a name taken literally."""
    return F.col(quote(name))


def count_rows(alias: str = "n") -> Column:
    """``COUNT(*)`` under a caller-chosen name."""
    return F.count(F.lit(1)).alias(alias)
