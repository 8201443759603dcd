"""Reading the stored catalogue tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_named(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored bronze catalogue table."""
    return read_named(spark, base_dir, "title_bronze")


def drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivered CSV files, one row per file with its whole text."""
    return read_named(spark, base_dir, "title_drops")


def rating_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lookup of rating spellings to standard codes."""
    return read_named(spark, base_dir, "rating_codes")
