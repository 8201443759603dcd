"""Streaming jobs over a landing folder of delivered CSV files.

The landing zone writes each delivered file as one row (``file_id``, ``path``,
``exported_at``, ``received_at``, ``content``) into Parquet files in a landing
folder; Structured Streaming picks the files up in arrival order. Every job
keeps its progress in a checkpoint folder, so after a stop (or a lost
executor) it resumes where it left off, with no file skipped or counted twice.

* :func:`start_ingest` appends every record of each well-formed file to a
  bronze folder through the file sink, whose metadata log commits each
  micro-batch atomically: a file's records land all together or not at all.
  Malformed files go to a quarantine folder the same way.
* :func:`start_rating_counts` and :func:`start_daily_counts` keep running
  counts in the streaming state store and write each micro-batch's updated
  counts to an update log folder keyed by batch id; replaying a batch rewrites
  the same folder, and :func:`latest_counts` reads the newest count per key.
* :func:`start_change_log` appends keyed records with their export time and
  file to a change log; :func:`current_table` merges it into the stored bronze
  table newest-first (export time, then file, then record), so a late file
  never overrides a newer version and replaying a file changes nothing.
  :func:`compact` folds the merge into a new version of the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rawlens.operators import changes
from rawlens.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, DROPS_SCHEMA
from rawlens.sources import csv_text
from rawlens.sources.tables import replace_table

DAY_MICROS = 86_400_000_000
RECORD_COLUMNS = ["file_id", "record_no", *BRONZE_COLUMNS]
RECORD_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("record_no", T.LongType())] + list(BRONZE_SCHEMA.fields)
)
CHANGE_SCHEMA = T.StructType(list(RECORD_SCHEMA.fields) + [T.StructField("exported_at", T.TimestampType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("bad_records", T.LongType()), T.StructField("first_bad_record", T.LongType()),
])


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivered files as a stream, oldest landing first."""
    reader = spark.readStream.schema(DROPS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def stream_records(files: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Records of well-formed files with markers NULL and ``release_year`` as bigint."""
    keep = ["file_id", "exported_at", "received_at"]
    parsed = csv_text.parse_files(files, keep=["file_id", "path", "exported_at", "received_at"])
    records = csv_text.normalize_nulls(csv_text.file_records(parsed, BRONZE_COLUMNS, keep), BRONZE_COLUMNS, tokens)
    return records.withColumn("release_year", csv_text.typed_value(F.col("release_year"), "bigint"))


def stream_quarantine(files: DataFrame) -> DataFrame:
    parsed = csv_text.parse_files(files)
    return csv_text.rows_where(parsed, F.col("malformed"), [
        F.col("file_id"), F.col("path"), F.col("bad_records"), F.col("first_bad_record"),
    ])


def _run(writer, available_now: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_ingest(spark: SparkSession, landing_dir: str, bronze_dir: str, quarantine_dir: str, checkpoint_dir: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Append records of landed files to ``bronze_dir``; list malformed files in ``quarantine_dir``."""
    files = landing_stream(spark, landing_dir, max_files_per_trigger)
    records = stream_records(files).select(*RECORD_COLUMNS)
    q_records = _run(
        records.writeStream.format("parquet").option("path", bronze_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/records").outputMode("append"),
        available_now,
    )
    return [q_records, start_quarantine(spark, landing_dir, quarantine_dir, f"{checkpoint_dir}/quarantine", available_now,
                                        max_files_per_trigger)]


def start_quarantine(spark: SparkSession, landing_dir: str, quarantine_dir: str, checkpoint_dir: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """List landed files that are malformed in ``quarantine_dir``."""
    return _run(
        stream_quarantine(landing_stream(spark, landing_dir, max_files_per_trigger)).writeStream.format("parquet")
        .option("path", quarantine_dir).option("checkpointLocation", checkpoint_dir).outputMode("append"),
        available_now,
    )


def read_committed(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows committed by a file-sink stream (uncommitted files are ignored).

    With ``schema`` (such as :data:`RECORD_SCHEMA`), a sink that has committed
    no rows yet reads as an empty frame instead of failing schema inference.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folder)


def _update_log_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def start_rating_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running count of records per rating (NULL a value of its own)."""
    records = stream_records(landing_stream(spark, landing_dir, max_files_per_trigger))
    counts = records.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    return _run(
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_update_log_writer(out_dir)),
        available_now,
    )


def start_daily_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       lateness: str | None = None, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running count of records per UTC export day and type.

    Late files are counted in their export day. The state holds one row per
    day and type, so it grows with the calendar, not with the data, and by
    default no watermark is set and no file is ever dropped. Passing
    ``lateness`` (such as ``"30 days"``) lets Spark discard days older than
    that behind the newest export seen, dropping files later than it.
    """
    records = stream_records(landing_stream(spark, landing_dir, max_files_per_trigger))
    if lateness:
        records = records.withWatermark("exported_at", lateness)
    counts = (
        records.groupBy(F.window("exported_at", "1 day").alias("day"), F.col("type"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.date_from_unix_date(F.floor(F.unix_micros(F.col("day.start")) / DAY_MICROS).cast("int")).alias(
                "export_date"),
            "type",
            "n",
        )
    )
    return _run(
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_update_log_writer(out_dir)),
        available_now,
    )


RATING_COUNTS_SCHEMA = T.StructType([
    T.StructField("rating", T.StringType()), T.StructField("n", T.LongType()), T.StructField("batch_id", T.LongType()),
])
DAILY_COUNTS_SCHEMA = T.StructType([
    T.StructField("export_date", T.DateType()), T.StructField("type", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("batch_id", T.LongType()),
])


def latest_counts(spark: SparkSession, out_dir: str, keys: list[str], value: str = "n",
                  schema: T.StructType | None = None) -> DataFrame:
    """The newest count per key from an update log.

    With ``schema`` (:data:`RATING_COUNTS_SCHEMA`, :data:`DAILY_COUNTS_SCHEMA`),
    a log without batches yet reads as empty.
    """
    log = (spark.read.schema(schema) if schema is not None else spark.read).parquet(out_dir)
    return log.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


def start_change_log(spark: SparkSession, landing_dir: str, changes_dir: str, checkpoint_dir: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append keyed records, with export time, file and record number, to a change log."""
    records = stream_records(landing_stream(spark, landing_dir, max_files_per_trigger))
    keyed = records.where(F.col("show_id").isNotNull()).select(*RECORD_COLUMNS, "exported_at")
    return _run(
        keyed.writeStream.format("parquet").option("path", changes_dir)
        .option("checkpointLocation", checkpoint_dir).outputMode("append"),
        available_now,
    )


def current_table(stored: DataFrame, change_log: DataFrame) -> DataFrame:
    """The stored table with the newest logged version of every key applied."""
    return changes.merge_versions(stored, change_log).select(*BRONZE_COLUMNS)


def compact(stored: DataFrame, change_log: DataFrame, table: str, root: str) -> str:
    """Write the merged table as a new version of ``table``; returns its folder.

    The export time, file and record of each merged version are stored with it, so a file
    that lands later but was exported earlier changes nothing.
    """
    return replace_table(changes.merge_versions(stored, change_log), table, root)
