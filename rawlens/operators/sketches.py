"""One-pass estimates for very large tables.

* distinct counts merge HyperLogLog sketches built per task, so only the
  sketches (kilobytes) reach the final aggregate;
* heavy values are found by counting hash buckets first and then counting
  exactly only the values in buckets heavy enough to matter;
* quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``);
* surplus copies are counted over 128-bit row fingerprints, so whole rows
  are never grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawlens.functions.columns import col, count_rows
from rawlens.functions.rows import fingerprint
from rawlens.operators.common import rows_of_structs
from rawlens.operators.profiling import long_values

# log2 of the sketch size: 2^14 slots give about 0.8% relative error, and
# sketches stay exact while a column has only a few thousand distinct values.
DEFAULT_LG_K = 14


def distinct_estimates(df: DataFrame, columns: list[str] | None = None, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """``(column_name, distinct_estimate)`` for each column from HLL sketches.

    NULL is not counted; a column without values gives 0. Sketches skip the empty
    string, so every value gets a letter in front.
    """
    columns = columns or df.columns
    aggs = [F.hll_sketch_agg(F.concat(F.lit("v"), col(c).cast("string")), lg_k).alias(f"s{i}") for i, c in enumerate(columns)]
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.round(F.coalesce(F.hll_sketch_estimate(F.col(f"s{i}")).cast("double"), F.lit(0.0))).alias(
                "distinct_estimate"
            ),
        )
        for i, c in enumerate(columns)
    ]
    return df.agg(*aggs).select(rows_of_structs(*structs))


def heavy_values(df: DataFrame, columns: list[str], share: float = 0.0075, count_name: str = "n_estimate",
                 buckets: int = 1 << 16) -> DataFrame:
    """Values holding at least ``share`` of all rows, per column, with their exact counts.

    The first pass counts rows per (column, hash bucket of the value): at most
    ``buckets`` groups per column and task cross the shuffle, whatever the
    number of distinct values. A bucket holds at least as many rows as any
    value in it, so only buckets reaching the threshold can hold a reported
    value; there are at most ``1 / share`` of them per column, a bound that
    makes them safe to broadcast. The second pass counts exactly only the
    values falling in those buckets. NULL is not a value here.
    """
    if not 0 < share <= 1:
        raise ValueError("share must lie in (0, 1]; it bounds how many buckets are broadcast")
    rows = df.count()
    threshold = F.lit(rows * share)
    cells = long_values(df, columns).where(F.col("value").isNotNull()).withColumn(
        "_bucket", F.pmod(F.xxhash64("value"), F.lit(buckets))
    )
    busy = (
        cells.groupBy("column_name", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= threshold)
        .select("column_name", "_bucket")
    )
    candidates = cells.join(F.broadcast(busy), ["column_name", "_bucket"], "left_semi")
    freq = candidates.groupBy("column_name", "value").agg(count_rows(count_name))
    return freq.where(F.col(count_name) >= threshold).select("column_name", "value", count_name)


def quantiles(df: DataFrame, column: str, probabilities: list[float], accuracy: int = 10_000) -> DataFrame:
    """``(quantile, <column>)``: values whose rank is within ``1/accuracy`` of each probability."""
    qs = F.array(*[F.lit(float(q)) for q in probabilities])
    est = df.agg(F.percentile_approx(col(column), qs, accuracy).alias("_v"))
    return est.select(
        F.inline(F.arrays_zip(qs.alias("quantile"), F.coalesce(F.col("_v"), F.array_repeat(F.lit(None).cast(
            df.schema[column].dataType), len(probabilities))).alias(column)))
    )


def surplus_copies(df: DataFrame) -> DataFrame:
    """``(row_count, duplicate_estimate)``: rows minus distinct rows, by fingerprint.

    Only the two 64-bit hashes of each row cross the shuffle; distinct rows
    sharing both hashes would be the only source of error.
    """
    h1, h2 = fingerprint(df.columns)
    hashed = df.select(h1.alias("_h1"), h2.alias("_h2"))
    per_row = hashed.groupBy("_h1", "_h2").agg(count_rows("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_estimate"),
    )
