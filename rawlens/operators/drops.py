"""Reports on delivered files: quarantine, headers, repeats, lateness, changes.

All start from :func:`rawlens.sources.csv_text.parse_files`, which yields one
row per file, so most reports are projections of that row. Grouping files by
content uses a SHA-256 digest, so only digests cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawlens.operators.dominance import DEFAULT_WINDOW_ROWS, dominated_counts
from rawlens.schema import BRONZE_COLUMNS
from rawlens.sources.csv_text import rows_where

def quarantined_files(parsed: DataFrame) -> DataFrame:
    """Files with at least one record whose field count differs from the header's."""
    return rows_where(parsed, F.col("malformed"), [
        F.col("file_id"),
        F.col("path"),
        F.col("header_fields").cast("int").alias("header_fields"),
        F.col("bad_records"),
        F.col("first_bad_record"),
    ])


def expected_header(columns: list[str] | None = None) -> F.Column:
    return F.array(*[F.lit(c) for c in (columns or BRONZE_COLUMNS)])


def header_mismatches(parsed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Files whose header is not exactly the expected names in the expected order."""
    return rows_where(parsed, F.col("header") != expected_header(columns),
                      [F.col("file_id"), F.col("header").alias("header_columns")])


def file_report(files: DataFrame, parsed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per file: records, malformed, header order and the file it repeats.

    Files with byte-equal content are grouped by their SHA-256 digest; the
    original is the one received first (ties by smaller ``file_id``), found
    with a partially aggregated ``min`` so a file re-sent many times never
    gathers in one task.
    """
    digests = files.select("file_id", "received_at", F.sha2(F.col("content"), 256).alias("_digest"))
    originals = digests.groupBy("_digest").agg(
        F.min(F.struct("received_at", "file_id")).getField("file_id").alias("_original")
    )
    copies = digests.join(originals, "_digest").select(
        "file_id", F.when(F.col("file_id") != F.col("_original"), F.col("_original")).alias("duplicate_of")
    )
    summary = parsed.select(
        "file_id",
        F.col("records_n").alias("records"),
        "malformed",
        (F.col("header") == expected_header(columns)).alias("header_in_order"),
    )
    return summary.join(copies, "file_id").select("file_id", "records", "malformed", "header_in_order", "duplicate_of")


def late_files(files: DataFrame, window_rows: int = DEFAULT_WINDOW_ROWS) -> DataFrame:
    """Files received after at least one file that was exported later than them.

    ``overtaken_by`` counts the files exported strictly later and received
    strictly earlier, computed by :func:`rawlens.operators.dominance.dominated_counts`
    without forming pairs of files.
    """
    meta = files.select("file_id", "exported_at", "received_at")
    counts = dominated_counts(meta, "file_id", "exported_at", "received_at", window_rows)
    late = meta.join(counts.where(F.col("n") > 0), "file_id")
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("exported_at")) / 1_000_000).cast("bigint")
    return late.select("file_id", "exported_at", "received_at", delay.alias("delay_seconds"),
                       F.col("n").alias("overtaken_by"))


def change_summary(files: DataFrame, records: DataFrame, bronze: DataFrame, key: str = "show_id") -> DataFrame:
    """Per file: records updating stored keys, records adding new keys, records without a key.

    Every row of ``files`` gives one line, also a file without records.
    """
    stored = bronze.where(F.col(key).isNotNull()).select(F.col(key).alias("_k")).distinct().withColumn("_known", F.lit(True))
    flagged = records.select("file_id", F.col(key).alias("_k")).join(stored, "_k", "left")
    counts = flagged.groupBy("file_id").agg(
        F.count_if(F.col("_k").isNotNull() & F.col("_known").isNotNull()).alias("updates"),
        F.count_if(F.col("_k").isNotNull() & F.col("_known").isNull()).alias("additions"),
        F.count_if(F.col("_k").isNull()).alias("keyless"),
    )
    return files.select("file_id").join(counts, "file_id", "left").fillna(0, ["updates", "additions", "keyless"])


def null_marker_usage(records: DataFrame, columns: list[str], tokens: list[str]) -> DataFrame:
    """Per file, column and marker: how many fields hold that missing-value marker.

    ``records`` are the text records as parsed (before markers become NULL).
    The fields of all columns are unpivoted and counted in one grouping,
    combined inside each task first; the marker list is a literal filter.
    """
    fields = records.select("file_id", *columns).unpivot(["file_id"], columns, "column_name", "marker")
    return (
        fields.where(F.col("marker").isin(tokens))
        .groupBy("file_id", "column_name", "marker")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def encoding_faults(files: DataFrame) -> DataFrame:
    """Files of raw bytes that are not valid UTF-8 or mix styles of line end.

    ``crlf`` counts CR directly followed by LF, ``lf`` and ``cr`` every other one. They are counted on the
    bytes, inside quoted fields too, so a file in another encoding has its counts as well.
    """
    letters = F.decode("content", "ISO-8859-1")  # a letter for each byte, whatever the encoding
    count = lambda pattern: F.regexp_count(letters, F.lit(pattern)).cast("bigint")
    counted = files.select("file_id", "path", F.is_valid_utf8(F.col("content").cast("string")).alias("valid_utf8"),
                           count(r"\r\n").alias("crlf"), count(r"(?<!\r)\n").alias("lf"), count(r"\r(?!\n)").alias("cr"))
    styles = sum((F.col(c) > 0).cast("int") for c in ("crlf", "lf", "cr"))
    return counted.where(~F.col("valid_utf8") | (styles > 1))
