"""The ten-check quality profile of a bronze table, with computed verdicts.

One key check, one whole-row check, NULL checks and padding checks become rows
``(check_name, column_name, violations, passed)``. All NULL and padding counts
share one aggregate; the key and whole-row checks each need one grouping. So
the table is scanned three times however many columns are checked, and the
whole-row check moves 16-byte fingerprints rather than rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawlens.functions.columns import col, count_rows
from rawlens.functions.text import is_padded
from rawlens.operators.common import rows_of_structs
from rawlens.operators.profiling import repeated_row_groups

DEFAULT_KEYS = ["show_id"]
DEFAULT_REQUIRED = ["show_id", "title", "type", "release_year"]
DEFAULT_TEXT = ["title", "director", "country", "listed_in"]


def _check(name: str, column: str, violations) -> F.Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        F.lit(column).alias("column_name"),
        violations.cast("bigint").alias("violations"),
    )


def profile(df: DataFrame, keys: list[str] | None = None, required: list[str] | None = None,
            text_cols: list[str] | None = None) -> DataFrame:
    """Ten (or as many as asked) pass/fail checks of a table.

    * ``duplicate_keys``: distinct key values, NULL counted as one, on more than one row;
    * ``duplicate_rows`` (column ``*``): distinct whole rows stored more than once;
    * ``null_values``: rows where a required column is NULL;
    * ``untrimmed_text``: rows whose value starts or ends with U+0020.

    ``passed`` is true exactly when ``violations`` is 0.
    """
    keys = keys or DEFAULT_KEYS
    required = required or DEFAULT_REQUIRED
    text_cols = text_cols or DEFAULT_TEXT

    key_groups = (
        df.groupBy(*[col(k) for k in keys]).agg(count_rows("_n")).where(F.col("_n") > 1)
        .agg(F.count(F.lit(1)).alias("v"))
        .select(F.inline(F.array(_check("duplicate_keys", ",".join(keys), F.col("v")))))
    )
    row_groups = repeated_row_groups(df).select(
        F.inline(F.array(_check("duplicate_rows", "*", F.col("violations"))))
    )
    aggs = [F.count_if(col(c).isNull()).alias(f"n{i}") for i, c in enumerate(required)]
    aggs += [F.count_if(is_padded(col(c))).alias(f"p{i}") for i, c in enumerate(text_cols)]
    structs = [_check("null_values", c, F.col(f"n{i}")) for i, c in enumerate(required)]
    structs += [_check("untrimmed_text", c, F.col(f"p{i}")) for i, c in enumerate(text_cols)]
    per_column = df.agg(*aggs).select(rows_of_structs(*structs))

    checks = key_groups.unionByName(row_groups).unionByName(per_column)
    return checks.withColumn("passed", F.col("violations") == 0)
