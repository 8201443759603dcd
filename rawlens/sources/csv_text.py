"""CSV files held as text in a column, parsed with Spark's own expressions.

A landing zone often records each delivered file as one row (``file_id``,
``path``, timestamps, ``content``). This module turns such rows into records
without leaving the JVM: Java regular expressions split a file's text into
records (line breaks inside double quotes do not end a record) and each record
into fields, all inside one projection. A file is one row, so it is parsed by
one task; many files spread over all tasks, and nothing is shuffled.

Parsing rules:

* a leading byte-order mark is dropped; records end at LF or CRLF;
* empty lines outside quotes are skipped and do not count as records;
* the first record is the header; fields are separated by commas;
* a field wrapped in double quotes loses them, and each doubled quote inside
  stands for one quote; it may hold commas and line breaks;
* all other text is kept exactly, spaces included; an empty field is '';
* a file is malformed when any record's field count differs from its header's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawlens.schema import BRONZE_COLUMNS

# A quote opens a quoted run only at the start of a field; elsewhere it is text, as in
# '6" pipe'. Text after a closing quote (as in '"a"b') stays part of the field. A lone
# carriage return is text too. Possessive quantifiers keep matching linear.
REST_PATTERN = r'(?:[^,\r\n]++|\r(?!\n))*+'
# A quote that is never closed runs to the end of the file.
ONE_FIELD = r'(?:"(?:[^"]++|"")*+(?:"' + REST_PATTERN + r'|\z)|(?!")' + REST_PATTERN + r')'
RECORD_PATTERN = r'(?=[^\r\n]|\r(?!\n))' + ONE_FIELD + r'(?:,' + ONE_FIELD + r')*+'
# One field, matched after a comma is put in front of the record.
FIELD_PATTERN = ',(' + ONE_FIELD + ')'
QUOTED_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'

# The missing-value markers a raw CSV load turns into NULL: the empty string
# and these eighteen tokens, matched exactly (case-sensitive, untrimmed).
DEFAULT_NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Patterns a column's every non-NULL value must match for each inferred type,
# tried in this order; a column matching none of them stays text.
BIGINT_PATTERN = r"^\s*[+-]?\d+\s*$"
DOUBLE_PATTERN = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?)\s*$"
BOOLEAN_PATTERN = r"(?i)^(true|false)$"

FILE_COLUMNS = ["file_id", "path", "exported_at", "received_at"]


def _unquote(field: Column) -> Column:
    """A field without its enclosing quotes, each doubled quote standing for one.

    The usual shape, one quoted run and nothing after it, is handled with
    plain string functions; only other shapes fall back to the regex.
    """
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    single_run = (
        field.endswith('"') & (F.length(field) >= 2)
        & (F.instr(F.replace(inner, F.lit('""'), F.lit("")), '"') == 0)
    )
    head = F.regexp_extract(field, QUOTED_PATTERN, 1)
    tail = F.regexp_extract(field, QUOTED_PATTERN, 2)
    return (
        F.when(~field.startswith('"'), field)
        .when(single_run, F.replace(inner, F.lit('""'), F.lit('"')))
        .when(field.rlike(QUOTED_PATTERN), F.concat(F.replace(head, F.lit('""'), F.lit('"')), tail))
        .otherwise(F.replace(F.substring(field, F.lit(2), F.length(field)), F.lit('""'), F.lit('"')))  # never closed
    )


def record_fields(text: Column) -> Column:
    """``array<array<string>>``: the records of one CSV text, each as its fields."""
    no_bom = F.regexp_replace(text, "^﻿", "")
    records = F.regexp_extract_all(no_bom, F.lit(RECORD_PATTERN), 0)
    return F.transform(
        records,
        lambda r: F.transform(F.regexp_extract_all(F.concat(F.lit(","), r), F.lit(FIELD_PATTERN), 1), _unquote),
    )


def parse_files(files: DataFrame, content: str = "content", keep: list[str] | None = None) -> DataFrame:
    """One row per file: its metadata, ``header`` and data ``records`` as field arrays.

    Adds ``header_fields`` (fields in the header), ``records_n`` (data records,
    blank lines excluded), ``bad_records`` and ``first_bad_record`` (1-based
    position after the header, 0 when none), and ``malformed``.
    """
    keep = [c for c in (keep or FILE_COLUMNS) if c in files.columns]
    parsed = files.select(*keep, record_fields(F.col(content)).alias("_all"))
    header = F.coalesce(F.get("_all", F.lit(0)), F.array().cast("array<string>"))
    records = F.when(F.size("_all") > 1, F.slice("_all", 2, F.greatest(F.size("_all") - 1, F.lit(1)))).otherwise(
        F.array().cast("array<array<string>>")
    )
    staged = parsed.select(*keep, header.alias("header"), records.alias("records"))
    bad_flags = F.transform("records", lambda r: F.size(r) != F.size("header"))
    return staged.select(
        *keep,
        "header",
        "records",
        F.size("header").alias("header_fields"),
        F.size("records").cast("bigint").alias("records_n"),
        F.size(F.filter(bad_flags, lambda b: b)).cast("bigint").alias("bad_records"),
        F.array_position(bad_flags, True).cast("bigint").alias("first_bad_record"),
    ).withColumn("malformed", F.col("bad_records") > 0)


def rows_where(parsed: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """``parsed.where(condition).select(columns)`` without re-parsing.

    A plain filter on a parsed column would be pushed below the projection
    that parses the text, copying the parse into the filter. An outer
    generator keeps the parse in one place: rows failing the condition give
    an empty array, and the marker column drops them afterwards.
    """
    picked = F.when(condition, F.array(F.struct(F.lit(True).alias("_keep"), *columns)))
    return parsed.select(F.inline_outer(picked)).where(F.col("_keep")).drop("_keep")


def file_records(parsed: DataFrame, columns: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Records of well-formed files: ``file_id``, ``record_no`` and one text column per name.

    Fields go to columns by header name, whatever the header order; a name the
    header lacks gives NULL. Malformed files give no rows.
    """
    columns = columns or BRONZE_COLUMNS
    keep = keep or ["file_id"]
    positions = [(F.array_position("header", name) - 1).cast("int").alias(f"_i{i}") for i, name in enumerate(columns)]
    usable = F.when(~F.col("malformed"), F.col("records"))
    # An outer explode keeps Spark from inferring a size filter on the parsed
    # array, which it would push below (and so repeat) the parse.
    exploded = parsed.select(*keep, *positions, F.posexplode_outer(usable).alias("_pos", "_rec"))
    good = exploded.where(F.col("_pos").isNotNull())
    return good.select(
        *keep,
        (F.col("_pos") + 1).cast("bigint").alias("record_no"),
        *[F.get(F.col("_rec"), F.col(f"_i{i}")).alias(name) for i, name in enumerate(columns)],
    )


def scan_records(files: DataFrame, columns: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Parse and flatten in one step: the text records of every well-formed file."""
    keep = keep or ["file_id"]
    return file_records(parse_files(files, keep=list(dict.fromkeys(FILE_COLUMNS + keep))), columns, keep)


def normalize_nulls(df: DataFrame, columns: list[str], tokens: list[str] | None = None) -> DataFrame:
    """Turn missing-value markers into NULL in the listed text columns.

    Matching is exact: ``' NA'`` and ``'Null'`` stay text.
    """
    tokens = DEFAULT_NULL_TOKENS if tokens is None else tokens
    listed = set(columns)
    return df.select(
        *[
            F.when(~F.col(c).isin(tokens), F.col(c)).alias(c) if c in listed else F.col(c)
            for c in df.columns
        ]
    )


def matches_whole(c: Column, pattern: str) -> Column:
    """``c`` matches ``pattern`` as a whole: a final ``$`` must be the end of the value.

    Java's ``$`` also matches before a closing line break, so it is read as ``\\z``.
    """
    return c.rlike(pattern[:-1] + r"\z" if pattern.endswith("$") else pattern)


def _all_match(c: Column, cond: Column) -> Column:
    return F.bool_and(F.when(c.isNotNull(), cond))


def infer_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """One type per text column: 'bigint', 'double', 'boolean' or 'string'.

    A type is chosen only when every non-NULL value matches its pattern and
    converts (an integer must also fit in 64 bits); the first such type wins.
    A column without non-NULL values, or with dates, stays 'string'. All
    columns are decided by one aggregate over one scan.
    """
    aggs = []
    for i, name in enumerate(columns):
        c = F.col(name)
        aggs += [
            _all_match(c, matches_whole(c, BIGINT_PATTERN) & c.try_cast("bigint").isNotNull()).alias(f"b{i}"),
            _all_match(c, matches_whole(c, DOUBLE_PATTERN) & c.try_cast("double").isNotNull()).alias(f"d{i}"),
            _all_match(c, matches_whole(c, BOOLEAN_PATTERN)).alias(f"t{i}"),
        ]
    structs = []
    for i, name in enumerate(columns):
        data_type = (
            F.when(F.col(f"b{i}"), F.lit("bigint"))
            .when(F.col(f"d{i}"), F.lit("double"))
            .when(F.col(f"t{i}"), F.lit("boolean"))
            .otherwise(F.lit("string"))
        )
        structs.append(F.struct(F.lit(i + 1).alias("ordinal_position"), F.lit(name).alias("column_name"),
                                data_type.alias("data_type")))
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def typed_value(c: Column, data_type: str) -> Column:
    """A text value as the inferred type; surrounding spaces are ignored for numbers."""
    if data_type == "bigint":
        return F.when(matches_whole(c, BIGINT_PATTERN), F.trim(c, F.lit(" \t\r\n\f\u000b")).try_cast("bigint"))
    if data_type == "double":
        return F.when(matches_whole(c, DOUBLE_PATTERN), F.trim(c, F.lit(" \t\r\n\f\u000b")).try_cast("double"))
    if data_type == "boolean":
        return F.when(matches_whole(c, BOOLEAN_PATTERN), F.lower(c) == "true")
    return c


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named text columns to their types; other columns pass through."""
    return df.select(*[typed_value(F.col(c), types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
