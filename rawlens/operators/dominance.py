"""Counting, for every row, the rows that beat it in one column and trail it in another.

``dominated_counts`` gives, per row ``f``, the number of rows ``g`` with
``x_g > x_f`` and ``y_g < y_f`` (for delivered files: exported later, received
earlier). Comparing all pairs would be quadratic, so the count is built by
divide and conquer over each row's position ``p`` in descending ``x`` order:
a pair with ``p_g < p_f`` is split at exactly one level ``L``, where both rows
share the block ``p >> (L + 1)`` and ``g`` lies in its left half. Summing, over
the ``ceil(log2 N)`` levels, the left-half rows of each block that trail ``f``
in ``y`` counts every such pair once.

Per level the count is a running sum in ``y`` order inside each block. Blocks
up to ``window_rows`` rows use a window partitioned by block; larger blocks use
exact global ranks from a range-partitioned sort, so no task ever holds more
than a sort partition and no pairs are formed. Rows that tie in ``x`` are
removed by a second pass grouped by ``x``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawlens.session import shared_dir

DEFAULT_WINDOW_ROWS = 1 << 17


def global_rank(df: DataFrame, order: list[Column], name: str = "_rank") -> DataFrame:
    """Add the exact 0-based position of each row in ``order``.

    The sort range-partitions the rows; each row's position is its partition's
    offset (a running sum over one count per partition) plus its index inside
    the partition. The sorted rows are checkpointed so both uses see the same
    partitioning.
    """
    shared_dir(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset")
    )
    ranked = ordered.join(F.broadcast(offsets), "_pid")
    position = F.col("_offset") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return ranked.withColumn(name, position).drop("_pid", "_mid", "_offset")


def _level_counts(base: DataFrame, groups: list[str], level: int, window_rows: int) -> DataFrame:
    """Per right-half row: left-half rows of its block with a smaller ``y``."""
    block = [F.col(g) for g in groups] + [F.shiftright("_p", level + 1).alias("_blk")]
    rows = base.select("_id", "_y", *block, F.shiftright("_p", level).bitwiseAND(1).alias("_right"))
    keys = groups + ["_blk"]
    if (1 << (level + 1)) <= window_rows:
        w = Window.partitionBy(*keys).orderBy(F.col("_y"), F.col("_right").desc(), F.col("_id")).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        counted = rows.withColumn("_c", F.sum(1 - F.col("_right")).over(w))
        return counted.where(F.col("_right") == 1).select("_id", "_c")
    in_all = global_rank(rows, [*[F.col(k) for k in keys], F.col("_y"), F.col("_right").desc(), F.col("_id")], "_ru")
    in_right = global_rank(rows.where(F.col("_right") == 1), [*[F.col(k) for k in keys], F.col("_y"), F.col("_id")],
                           "_rr").select("_id", "_rr")
    start_all = in_all.groupBy(*keys).agg(F.min("_ru").alias("_su"))
    start_right = in_right.join(in_all.select("_id", *keys), "_id").groupBy(*keys).agg(F.min("_rr").alias("_sr"))
    right = in_all.where(F.col("_right") == 1).join(in_right, "_id").join(start_all, keys).join(start_right, keys)
    return right.select("_id", ((F.col("_ru") - F.col("_su")) - (F.col("_rr") - F.col("_sr"))).alias("_c"))


def _prefix_counts(base: DataFrame, groups: list[str], levels: int, window_rows: int) -> DataFrame:
    parts = [_level_counts(base, groups, lv, window_rows) for lv in range(levels)]
    if not parts:
        return base.select("_id", F.lit(0).cast("bigint").alias("_c"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("_id").agg(F.sum("_c").cast("bigint").alias("_c"))


def dominated_counts(df: DataFrame, id_col: str, x: str, y: str, window_rows: int = DEFAULT_WINDOW_ROWS) -> DataFrame:
    """``(id_col, n)``: rows with a strictly greater ``x`` and strictly smaller ``y``.

    ``id_col`` must be unique and ``x``, ``y`` non-NULL. Every row appears,
    with 0 when nothing dominates it.
    """
    rows = df.select(F.col(id_col).alias("_id"), F.col(x).alias("_x"), F.col(y).alias("_y"))
    n = rows.count()
    if n <= window_rows:
        # Few enough rows for one bounded window to number them.
        order = Window.orderBy(F.col("_x").desc(), F.col("_id"))
        base = rows.withColumn("_p", (F.row_number().over(order) - 1).cast("bigint"))
    else:
        base = global_rank(rows, [F.col("_x").desc(), F.col("_id")], "_p").checkpoint()
    levels = max(0, math.ceil(math.log2(n))) if n > 1 else 0
    before = _prefix_counts(base, [], levels, window_rows)
    ties = _prefix_counts(base, ["_x"], levels, window_rows).withColumnRenamed("_c", "_t")
    counted = base.select("_id").join(before, "_id", "left").join(ties, "_id", "left")
    return counted.select(
        F.col("_id").alias(id_col),
        (F.coalesce("_c", F.lit(0)) - F.coalesce("_t", F.lit(0))).cast("bigint").alias("n"),
    )
