"""Whole-row identity without shuffling whole rows.

A 128-bit fingerprint of all columns lets a job find candidate duplicates by
moving 16 bytes per row instead of the row itself. NULL is hashed as a flag, so
``(NULL, 'x')`` and ``('x', NULL)`` differ. Two different rows share one with
probability 2^-128, so operators take equal fingerprints for equal rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawlens.functions.columns import col


def _hash_inputs(columns: list[str]) -> list[Column]:
    parts: list[Column] = []
    for name in columns:
        parts.append(col(name))
        parts.append(col(name).isNull())
    return parts


def fingerprint(columns: list[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of the listed columns."""
    parts = _hash_inputs(columns)
    return F.xxhash64(*parts), F.xxhash64(F.lit("rawlens-second-seed"), *parts)


def with_fingerprint(df: DataFrame, columns: list[str] | None = None, names: tuple[str, str] = ("_h1", "_h2")) -> DataFrame:
    h1, h2 = fingerprint(columns or df.columns)
    return df.withColumn(names[0], h1).withColumn(names[1], h2)

