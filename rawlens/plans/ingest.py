"""Full refresh of the bronze table from delivered CSV files.

The load runs in stages so that nothing touches the target until the whole
input has been parsed and typed:

1. every file is parsed once (JVM-side) and the parsed files are written to a
   staging folder below the shared work folder; malformed files are listed in
   a quarantine folder and contribute no rows;
2. one aggregate over the staged records (markers turned into NULL) infers a
   type per column;
3. the typed records are written as a new version of the target table, and
   only then does the catalog entry switch to it.

Running the job twice on the same input stores the same rows. Each run's
staging folder (parsed files and the quarantine list) stays below the shared
work folder as the record of that load; retention is left to the operator.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawlens.operators.profiling import shape
from rawlens.plans.report import profile
from rawlens.session import fresh_dir
from rawlens.sources.csv_text import apply_types, file_records, infer_types, normalize_nulls, parse_files, rows_where
from rawlens.sources.csv_files import read_csv
from rawlens.sources.jdbc import replace_jdbc
from rawlens.sources.tables import read_table, replace_table
from rawlens.schema import BRONZE_COLUMNS


@dataclass
class StagedLoad:
    records: DataFrame      # text records of well-formed files, markers NULL
    quarantine: DataFrame   # file_id and path of malformed files
    types: dict[str, str]   # inferred type per column


def stage_drops(spark: SparkSession, files: DataFrame, columns: list[str] | None = None,
                tokens: list[str] | None = None) -> StagedLoad:
    """Parse every file once, stage its records and decide the column types."""
    columns = columns or BRONZE_COLUMNS
    work = fresh_dir(spark, "ingest")
    parsed = parse_files(files)
    parsed.write.parquet(f"{work}/parsed")
    parsed = spark.read.parquet(f"{work}/parsed")
    quarantine = rows_where(parsed, F.col("malformed"),
                            [F.col("file_id"), F.col("path"), F.col("bad_records"), F.col("first_bad_record")])
    quarantine.write.parquet(f"{work}/quarantine")
    records = normalize_nulls(file_records(parsed, columns), columns, tokens)
    types = {r["column_name"]: r["data_type"] for r in infer_types(records, columns).collect()}
    return StagedLoad(records, spark.read.parquet(f"{work}/quarantine"), types)


def typed_rows(staged: StagedLoad, columns: list[str] | None = None) -> DataFrame:
    """The staged records as the stored table holds them: typed, no load columns."""
    columns = columns or BRONZE_COLUMNS
    return apply_types(staged.records.select(*columns), staged.types)


def ingest_drops(spark: SparkSession, files: DataFrame, table: str, root: str,
                 tokens: list[str] | None = None) -> DataFrame:
    """Replace ``table`` (data below ``root``) with all records of the well-formed files.

    Returns one row: ``row_count`` and ``column_count`` of the stored table.
    """
    staged = stage_drops(spark, files, tokens=tokens)
    replace_table(typed_rows(staged), table, root)
    return shape(read_table(spark, table)).select(
        F.col("row_count").cast("bigint"), F.col("column_count").cast("int")
    )


def ingest_csv_files(spark: SparkSession, paths: str | list[str], table: str, root: str,
                     tokens: list[str] | None = None, multiline: bool = True) -> DataFrame:
    """Replace ``table`` with the rows of CSV files on a file system; returns the loaded shape.

    The files are read as text with ``FAILFAST`` and markers become NULL. The
    type inference then reads every record, so a ragged file stops the job
    before the target is touched.
    """
    raw = read_csv(spark, paths, multiline=multiline)
    text = normalize_nulls(raw, raw.columns, tokens)
    types = {r["column_name"]: r["data_type"] for r in infer_types(text, text.columns).collect()}
    replace_table(apply_types(text, types), table, root)
    return shape(read_table(spark, table)).select(
        F.col("row_count").cast("bigint"), F.col("column_count").cast("int")
    )


def ingest_drops_jdbc(spark: SparkSession, files: DataFrame, url: str, table: str, properties: dict[str, str],
                      tokens: list[str] | None = None) -> DataFrame:
    """The same full refresh into a database table over JDBC; returns the loaded shape."""
    staged = stage_drops(spark, files, tokens=tokens)
    rows = typed_rows(staged)
    replace_jdbc(rows, url, table, properties)
    return shape(rows).select(F.col("row_count").cast("bigint"), F.col("column_count").cast("int"))


def ingest_then_profile(spark: SparkSession, files: DataFrame, table: str, root: str) -> DataFrame:
    """Full refresh from the files, then the ten-check profile of the stored table."""
    ingest_drops(spark, files, table, root).collect()
    return profile(read_table(spark, table))
