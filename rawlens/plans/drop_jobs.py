"""Named jobs over the delivered CSV files (``title_drops``) and the bronze table.

Each takes a session and the folder holding the stored tables and returns a
DataFrame. Jobs that store a table write below the session's shared folder
(``spark.checkpoint.dir``), in a fresh subfolder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlens.operators import changes, drops as drop_ops
from rawlens.plans import history, ingest, merge
from rawlens.plans.report import profile
from rawlens.schema import BRONZE_COLUMNS
from rawlens.session import fresh_dir, shared_dir
from rawlens.sources import csv_text
from rawlens.sources.parquet import bronze, drops, read_named

BRONZE_TABLE = "bronze_titles"
MERGED_TABLE = "merged_titles"
HISTORY_TABLE = "title_history"


def _records(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    keep = keep or ["file_id"]
    return csv_text.scan_records(drops(spark, base_dir), BRONZE_COLUMNS, keep)


def _normalized(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    return csv_text.normalize_nulls(_records(spark, base_dir, keep), BRONZE_COLUMNS)


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("release_year", csv_text.typed_value(F.col("release_year"), "bigint"))


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of every well-formed delivered file, fields as written."""
    return _records(spark, base_dir)


def csv_null_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parsed records with missing-value markers turned into NULL."""
    return _normalized(spark, base_dir)


def drop_null_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file and column, how often each missing-value marker occurs."""
    return drop_ops.null_marker_usage(_records(spark, base_dir), BRONZE_COLUMNS, csv_text.DEFAULT_NULL_TOKENS)


def csv_infer_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type a load gives each column, inferred over all records."""
    return csv_text.infer_types(_normalized(spark, base_dir), BRONZE_COLUMNS)


def load_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and data columns a load of the delivered files brings in."""
    return _records(spark, base_dir).agg(
        F.count(F.lit(1)).alias("row_count"), F.lit(len(BRONZE_COLUMNS)).alias("column_count")
    )


def drop_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered files that cannot be loaded: a record with the wrong field count."""
    return drop_ops.quarantined_files(csv_text.parse_files(drops(spark, base_dir)))


def drop_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: records, malformed, header order and the earlier file it repeats."""
    files = drops(spark, base_dir)
    return drop_ops.file_report(files, csv_text.parse_files(files))


def drop_header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files whose header does not list the twelve columns in the expected order."""
    return drop_ops.header_mismatches(csv_text.parse_files(drops(spark, base_dir)))


def drop_encoding_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files delivered as bytes that are not valid UTF-8 or mix styles of line end."""
    return drop_ops.encoding_faults(read_named(spark, base_dir, "title_drop_bytes"))


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of every day's deliveries, with running totals from the stored profiles."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    records = _normalized(spark, base_dir, ["file_id", "received_at"]).withColumn("load_date", day)
    stored = fresh_dir(spark, "profile-history")
    history.store_summaries(history.summarise_loads(records, BRONZE_COLUMNS), stored)
    return history.running_totals(spark, stored)


def late_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files received after a file exported later than them."""
    return drop_ops.late_files(drops(spark, base_dir))


LATE_DROPS_SQL = """
SELECT f.file_id, f.exported_at, f.received_at,
       CAST(floor((epoch_us(f.received_at) - epoch_us(f.exported_at)) / 1000000) AS BIGINT) AS delay_seconds,
       count(*) AS overtaken_by
FROM title_drops f JOIN title_drops g ON g.exported_at > f.exported_at AND g.received_at < f.received_at
GROUP BY f.file_id, f.exported_at, f.received_at
"""


def drops_latest_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest delivered version of each title."""
    return changes.latest_versions(_with_year(_normalized(spark, base_dir, ["file_id", "exported_at"])))


def bronze_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored bronze table after merging the newest delivered version of each title."""
    staged = merge.stage_changes(spark, drops(spark, base_dir))
    return merge.merge_drops(bronze(spark, base_dir), staged, MERGED_TABLE, fresh_dir(spark, "merged"))


def bronze_load_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole rows a full refresh from the files would add to or remove from bronze."""
    delivered = _with_year(_normalized(spark, base_dir))
    return changes.bag_difference(bronze(spark, base_dir), delivered, BRONZE_COLUMNS)


def title_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored version history of each delivered title with validity intervals."""
    staged = merge.stage_changes(spark, drops(spark, base_dir))
    return merge.store_history(spark, staged, HISTORY_TABLE, fresh_dir(spark, "history"))


def drop_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: records updating stored titles, adding new ones, or without a key.

    Files are parsed once: what is parsed is checkpointed, as files and records are read apart.
    """
    shared_dir(spark)
    parsed = csv_text.parse_files(drops(spark, base_dir), keep=["file_id"]).checkpoint()
    records = csv_text.normalize_nulls(csv_text.file_records(parsed, ["show_id"], ["file_id"]), ["show_id"])
    return drop_ops.change_summary(parsed.where("NOT malformed"), records, bronze(spark, base_dir))


def profile_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL share of each column in bronze versus the delivered records."""
    return changes.null_share_drift(bronze(spark, base_dir), _normalized(spark, base_dir), BRONZE_COLUMNS)


def drops_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten-check profile of the records a load would store, computed before loading them."""
    staged = ingest.stage_drops(spark, drops(spark, base_dir))
    return profile(ingest.typed_rows(staged))


def bronze_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full refresh of the bronze table from all delivered files; the loaded shape."""
    return ingest.ingest_drops(spark, drops(spark, base_dir), BRONZE_TABLE, fresh_dir(spark, "bronze"))


def ingest_then_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full refresh from the files, then the ten-check profile of the stored table."""
    return ingest.ingest_then_profile(spark, drops(spark, base_dir), BRONZE_TABLE, fresh_dir(spark, "bronze"))
