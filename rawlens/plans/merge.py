"""Merge delivered files into a stored table, and store the history of their titles.

Files are parsed once into a staging folder below the shared folder. Malformed files
and records without a key are listed there and take no part. The merged table is
written as a new version, and only then does the catalog entry switch to it, so
readers see all of a merge or nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from rawlens.operators import changes
from rawlens.operators.drops import quarantined_files
from rawlens.schema import BRONZE_COLUMNS
from rawlens.session import fresh_dir
from rawlens.sources import csv_text
from rawlens.sources.tables import read_table, replace_table


@dataclass
class StagedChanges:
    records: DataFrame      # text records that have a key, with their file and its export time
    keyless: DataFrame      # records without a key
    quarantine: DataFrame   # malformed files


def stage_changes(spark: SparkSession, files: DataFrame) -> StagedChanges:
    """Parse every file once and store what can't be merged apart from what can."""
    work = fresh_dir(spark, "merge")
    csv_text.parse_files(files, keep=["file_id", "path", "exported_at"]).write.parquet(f"{work}/parsed")
    parsed = spark.read.parquet(f"{work}/parsed")
    quarantined_files(parsed).write.parquet(f"{work}/quarantine")
    records = csv_text.normalize_nulls(csv_text.file_records(parsed, BRONZE_COLUMNS, ["file_id", "exported_at"]), BRONZE_COLUMNS)
    records.where("show_id IS NULL").write.parquet(f"{work}/keyless")
    return StagedChanges(records.where("show_id IS NOT NULL"), spark.read.parquet(f"{work}/keyless"),
                         spark.read.parquet(f"{work}/quarantine"))


def merge_drops(stored: DataFrame, staged: StagedChanges, table: str, root: str) -> DataFrame:
    """Store ``stored`` as ``table`` after each title's newest delivered version has been merged; return its rows.

    Beside the twelve columns, ``table`` keeps the export time, file and record of each
    merged version. Passing it as ``stored`` later lets older files change nothing, and
    the same files change nothing either.
    """
    typed = staged.records.withColumn("release_year", csv_text.typed_value(F.col("release_year"), "bigint"))
    replace_table(changes.merge_versions(stored, typed), table, root)
    return read_table(stored.sparkSession, table).select(*BRONZE_COLUMNS)


def store_history(spark: SparkSession, staged: StagedChanges, table: str, root: str) -> DataFrame:
    """Store every title's versions with their validity as ``table`` and return its rows."""
    replace_table(changes.version_history(staged.records), table, root)
    return read_table(spark, table)
