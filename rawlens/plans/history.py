"""Profiles of loads, stored one by one and added up without reading the loads again.

A summary has a row per column: records, NULLs, and a HyperLogLog sketch of the distinct values. Counts add up and
sketches merge, so the profile of all deliveries follows from their summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rawlens.functions.columns import col, count_rows
from rawlens.operators.common import rows_of_structs
from rawlens.operators.sketches import DEFAULT_LG_K


def summarise_loads(records: DataFrame, columns: list[str], load: str = "load_date") -> DataFrame:
    """``(<load>, column_name, records, nulls, sketch)`` for every load in ``records`` and every column."""
    aggs = [count_rows("records")]
    for i, c in enumerate(columns):
        # Sketches skip the empty string, so every value gets a letter in front.
        aggs += [F.count_if(col(c).isNull()).alias(f"n{i}"), F.hll_sketch_agg(F.concat(F.lit("v"), col(c).cast("string")), DEFAULT_LG_K).alias(f"s{i}")]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col("records"), F.col(f"n{i}").alias("nulls"), F.col(f"s{i}").alias("sketch"))
               for i, c in enumerate(columns)]
    return records.groupBy(col(load)).agg(*aggs).select(col(load), rows_of_structs(*structs))


def store_summaries(summaries: DataFrame, history: str) -> None:
    """Add summaries to those in the folder ``history``. One of the same load as an earlier one replaces it.

    Nothing is overwritten: readers take the summary stored last, so a load that fails halfway does no harm.
    """
    summaries.withColumn("stored_at", F.current_timestamp()).write.mode("append").parquet(history)


def running_totals(spark: SparkSession, history: str, load: str = "load_date") -> DataFrame:
    """Each load's own counts, and the totals of it and all earlier loads, from stored summaries."""
    stored = spark.read.parquet(history)
    last = stored.groupBy(col(load), "column_name").agg(F.max_by(F.struct("records", "nulls", "sketch"), "stored_at").alias("last"))
    so_far = Window.partitionBy("column_name").orderBy(col(load)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sketch = F.hll_union_agg("last.sketch").over(so_far)
    return last.select(
        col(load), "column_name", "last.records", "last.nulls", F.sum("last.records").over(so_far).alias("total_records"),
        F.sum("last.nulls").over(so_far).alias("total_nulls"), F.round(F.hll_sketch_estimate(sketch).cast("double")).alias("total_distinct"))
