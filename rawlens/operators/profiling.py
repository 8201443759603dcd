"""Profiling operators: size, keys, missing values, distributions and padding.

Each takes a DataFrame and column names and returns a lazy DataFrame. Counts
use ``count(*)``/``count_if`` so an empty input gives zeros, NULL forms one
group of its own, and grouping is exact: case, padding and every code point
matter. Several statistics computed together share one scan and, where a
grouping is needed, one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawlens.functions.columns import col, count_rows
from rawlens.functions.rows import with_fingerprint
from rawlens.functions.text import ends_with_space, is_padded, starts_with_space, text_shape
from rawlens.operators.common import exact_percent, rows_of_structs


def shape(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``column_count`` of the frame."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.lit(len(df.columns)).alias("column_count"))


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count``; 0 on an empty table."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "n") -> DataFrame:
    """Key values seen on more than one row, with their row count.

    A NULL key is a value of its own and is reported when repeated. Partial
    aggregation before the shuffle collapses a hot key to one row per task.
    """
    return df.groupBy(*[col(k) for k in keys]).agg(count_rows(count_name)).where(F.col(count_name) > 1)


def duplicate_rows(df: DataFrame, count_name: str = "n") -> DataFrame:
    """Distinct whole rows occurring more than once, with their number of copies.

    Copies are combined inside each task before the shuffle.
    """
    return df.groupBy(*[col(c) for c in df.columns]).agg(count_rows(count_name)).where(F.col(count_name) > 1)


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with ``<column>_null`` for each listed column."""
    return df.agg(*[F.count_if(col(c).isNull()).alias(f"{c}_null") for c in columns])


def null_percent(df: DataFrame, column: str, scale: int = 2) -> DataFrame:
    """NULL count of one column and its exact share of all rows, in percent."""
    nulls = F.count_if(col(column).isNull())
    total = F.count(F.lit(1))
    return df.agg(nulls.alias(f"{column}_null"), exact_percent(nulls, total, scale).alias(f"{column}_null_percent"))


def value_counts(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Full frequency table of one column, most frequent first.

    Ties are broken by value in code-point order with NULL last, so the order
    is fully determined.
    """
    return (
        df.groupBy(col(column))
        .agg(count_rows(count_name))
        .orderBy(F.col(count_name).desc(), F.asc_nulls_last(col(column)))
    )


def untrimmed_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Whole rows where any listed column starts or ends with U+0020.

    A row padded in several columns appears once; a stored repeat appears
    again. The filter runs right after the scan, with no shuffle.
    """
    cond = None
    for c in columns:
        padded = col(c) != F.trim(col(c))
        cond = padded if cond is None else cond | padded
    # A NULL comparison drops the row like a false one; keeping the bare
    # comparison lets Spark push an IsNotNull filter into the scan.
    return df.where(cond)


def preview(df: DataFrame, columns: list[str], n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` rows of the listed columns; the scan stops early.

    Without ``order_by`` any rows may come back, as with ``LIMIT``; with it,
    the first rows in that order (NULLs last).
    """
    out = df
    if order_by:
        out = out.orderBy(*[F.asc_nulls_last(col(c)) for c in order_by])
    return out.select(*[col(c) for c in columns]).limit(n)


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``(ordinal_position, column_name, data_type)`` from the schema; no scan."""
    rows = [
        F.struct(F.lit(i + 1).alias("ordinal_position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(df.schema.fields)
    ]
    if not rows:
        return spark.createDataFrame([], "ordinal_position int, column_name string, data_type string")
    return spark.range(1).select(F.inline(F.array(*rows)))


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def padding_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per text column: rows with a leading, a trailing, or any U+0020 padding.

    All counts come from one aggregate over one scan.
    """
    columns = columns or text_columns(df)
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count_if(starts_with_space(col(c))).alias(f"l{i}"),
            F.count_if(ends_with_space(col(c))).alias(f"t{i}"),
            F.count_if(is_padded(col(c))).alias(f"u{i}"),
        ]
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"l{i}").alias("leading"),
            F.col(f"t{i}").alias("trailing"),
            F.col(f"u{i}").alias("untrimmed"),
        )
        for i, c in enumerate(columns)
    ]
    return df.agg(*aggs).select(rows_of_structs(*structs))


def null_counts_all(df: DataFrame, scale: int = 2) -> DataFrame:
    """Per column: position, NULL count and exact NULL percentage, one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    structs = [
        F.struct(
            F.lit(i + 1).alias("ordinal_position"),
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("null_count"),
            exact_percent(F.col(f"n{i}"), F.col("_rows"), scale).alias("null_percent"),
        )
        for i, c in enumerate(df.columns)
    ]
    return df.agg(*aggs).select(rows_of_structs(*structs))


def long_values(df: DataFrame, columns: list[str] | None = None, name: str = "column_name", value: str = "value") -> DataFrame:
    """Unpivot columns into ``(column_name, value)`` text rows.

    Non-text values are written as text first (integers as plain decimals).
    """
    columns = columns or df.columns
    as_text = df.select(*[col(c).cast("string").alias(c) for c in columns])
    return as_text.unpivot([], columns, name, value)


def value_counts_all(df: DataFrame, columns: list[str] | None = None, count_name: str = "n") -> DataFrame:
    """Frequency tables of many columns at once: ``(column_name, value, n)``.

    One scan and one shuffle serve every column.
    """
    return long_values(df, columns).groupBy("column_name", "value").agg(count_rows(count_name))


def column_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per text column: filled, missing, empty, distinct, padded, min and max length.

    Built on the shared frequency table, so every column is profiled by one
    scan and one shuffle; lengths are in Unicode code points.
    """
    columns = columns or text_columns(df)
    freq = value_counts_all(df, columns)
    v = F.col("value")
    n = F.col("n")
    stats = freq.groupBy("column_name").agg(
        F.sum(F.when(v.isNotNull(), n)).alias("non_null"),
        F.sum(F.when(v.isNull(), n)).alias("nulls"),
        F.sum(F.when(v == "", n)).alias("empty"),
        F.count(v).alias("distinct_values"),
        F.sum(F.when(is_padded(v), n)).alias("untrimmed"),
        F.min(F.length(v)).alias("min_length"),
        F.max(F.length(v)).alias("max_length"),
    )
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    out = names.join(F.broadcast(stats), "column_name", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "column_name",
        F.coalesce("non_null", zero).alias("non_null"),
        F.coalesce("nulls", zero).alias("nulls"),
        F.coalesce("empty", zero).alias("empty"),
        F.coalesce("distinct_values", zero).alias("distinct_values"),
        F.coalesce("untrimmed", zero).alias("untrimmed"),
        F.col("min_length").cast("int").alias("min_length"),
        F.col("max_length").cast("int").alias("max_length"),
    )


def value_patterns(df: DataFrame, columns: list[str], count_name: str = "n") -> DataFrame:
    """Counts of text shapes per column: letters as 'a', digits as '9'."""
    return (
        long_values(df, columns)
        .select("column_name", text_shape(F.col("value")).alias("pattern"))
        .groupBy("column_name", "pattern")
        .agg(count_rows(count_name))
    )


def malformed_keys(df: DataFrame, key: str, pattern: str, keep: list[str]) -> DataFrame:
    """Rows whose non-NULL key does not match ``pattern`` in full."""
    return df.where(col(key).isNotNull() & ~col(key).rlike(pattern)).select(*[col(c) for c in keep])


def duplicate_key_rows(df: DataFrame, keys: list[str], count_name: str = "n") -> DataFrame:
    """Every row whose key repeats, with the size of its key group.

    The repeated keys are found by a partially aggregated count and joined
    back null-safely (a NULL key is one group). Adaptive execution broadcasts the
    key set if it turns out small and splits a hot key otherwise.
    """
    dup = duplicate_keys(df, keys, "_group_n").select(
        *[col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_group_n"
    )
    cond = F.lit(True)
    for i, k in enumerate(keys):
        cond = cond & col(k).eqNullSafe(F.col(f"_k{i}"))
    joined = df.join(dup, cond, "inner")
    return joined.select(*[col(c) for c in df.columns], F.col("_group_n").alias(count_name))


def conflicting_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys stored with more than one distinct whole row.

    ``rows`` counts rows per key; ``versions`` counts distinct rows by their
    128-bit fingerprint, so only 16 bytes per row cross the shuffle.
    """
    fp = with_fingerprint(df.where(col(key).isNotNull()), df.columns)
    per_version = fp.groupBy(col(key), "_h1", "_h2").agg(count_rows("_n"))
    return (
        per_version.groupBy(col(key))
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def repeated_row_groups(df: DataFrame) -> DataFrame:
    """One row: the number of distinct whole rows stored more than once."""
    fp = with_fingerprint(df, df.columns)
    groups = fp.groupBy("_h1", "_h2").agg(count_rows("_n")).where(F.col("_n") > 1)
    return groups.agg(F.count(F.lit(1)).alias("violations"))
