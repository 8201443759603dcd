"""CSV files on a file system, read the way a raw load should read them.

``spark.read.csv`` is configured so that doubled quotes and quoted line breaks
survive (``multiLine`` with ``escape='"'``), padding is kept, and a record with
too many or too few fields stops the read (``FAILFAST``) instead of being cut
or padded silently. Files whose headers differ in names or order stop it too, as
Spark would match their columns by position. Every column is read as text; markers become NULL and
types are inferred afterwards with :mod:`rawlens.sources.csv_text`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rawlens.sources.csv_text import apply_types, infer_types, normalize_nulls


def read_csv(spark: SparkSession, path: str | list[str], multiline: bool = True, mode: str = "FAILFAST") -> DataFrame:
    """All fields as text; one task per file when ``multiline`` (quoted line breaks)."""
    return (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("quote", '"')
        .option("mode", mode)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def load_csv(spark: SparkSession, path: str | list[str], tokens: list[str] | None = None, multiline: bool = True,
             mode: str = "FAILFAST") -> DataFrame:
    """Read, turn markers into NULL and give every column its inferred type."""
    raw = read_csv(spark, path, multiline, mode)
    text = normalize_nulls(raw, raw.columns, tokens)
    types = {r["column_name"]: r["data_type"] for r in infer_types(text, text.columns).collect()}
    return apply_types(text, types)
