"""Change handling between delivered records and the stored bronze table.

* :func:`latest_versions` keeps the newest delivered record per key;
* :func:`merge_versions` merges those into the stored table;
* :func:`bag_difference` audits a full refresh row by row;
* :func:`version_history` builds validity intervals per key;
* :func:`null_share_drift` compares missing-value shares.

Newest-wins choices use a partially aggregated ``max`` over a struct ordered
by (export time, file, record), so the result does not depend on the order in
which files arrived and a hot key is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rawlens.functions.columns import col
from rawlens.operators.common import exact_percent, rows_of_structs
from rawlens.schema import BRONZE_COLUMNS
from rawlens.session import shared_dir

ORDER_COLUMNS = ["exported_at", "file_id", "record_no"]


def latest_versions(records: DataFrame, key: str = "show_id", columns: list[str] | None = None) -> DataFrame:
    """One row per non-NULL key: the record with the latest export, then file, then record number."""
    columns = columns or BRONZE_COLUMNS
    values = [c for c in columns if c != key]
    newest = (
        records.where(col(key).isNotNull())
        .groupBy(col(key))
        .agg(F.max(F.struct(*[F.col(c) for c in ORDER_COLUMNS], *[col(c) for c in values])).alias("_w"))
    )
    return newest.select(
        *[F.col(f"_w.{c}").alias(c) if c != key else col(key) for c in columns],
        *[F.col(f"_w.{c}").alias(c) for c in ORDER_COLUMNS if c != "exported_at"],
        F.col("_w.exported_at").alias("exported_at"),
    )


def merge_versions(stored: DataFrame, records: DataFrame, key: str = "show_id", columns: list[str] | None = None) -> DataFrame:
    """The stored table after a merge of delivered records, with the version each merged row comes from.

    The version is its export time, file and record number (:data:`ORDER_COLUMNS`). Rows
    of ``stored`` that have one are replaced by newer records only; rows without one, all
    copies of them, by any record with their key. Rows with a NULL key stay.
    """
    columns = columns or BRONZE_COLUMNS
    shared_dir(stored.sparkSession)
    for c in ORDER_COLUMNS:
        if c not in stored.columns:
            stored = stored.withColumn(c, F.lit(None).cast(records.schema[c].dataType))
    whole = [*[col(c) for c in columns], *[F.col(c) for c in ORDER_COLUMNS]]
    merged = stored.where("exported_at IS NOT NULL").select(*whole)
    winners = latest_versions(records.select(*whole).unionByName(merged), key, columns).checkpoint()
    keys = winners.select(col(key).alias("_k"))
    kept = stored.where("exported_at IS NULL").join(keys, col(key) == F.col("_k"), "left_anti")
    return kept.select(*whole).unionByName(winners.select(*whole))


def bag_difference(old: DataFrame, new: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows a replacement adds or removes, as bags: ``(side, n, *columns)``.

    Each distinct row occurring ``a`` times in ``old`` and ``b`` in ``new``
    gives ``('added', b - a)`` or ``('removed', a - b)``, or nothing if equal.
    Equal rows are combined inside each task before the shuffle.
    """
    columns = columns or old.columns
    both = (old.select(*[col(c) for c in columns], F.lit(-1).alias("_s"))
            .unionByName(new.select(*[col(c) for c in columns], F.lit(1).alias("_s"))))
    net = both.groupBy(*[col(c) for c in columns]).agg(F.sum("_s").alias("_net")).where(F.col("_net") != 0)
    return net.select(
        F.when(F.col("_net") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("side"),
        F.abs(F.col("_net")).cast("bigint").alias("n"),
        *[col(c) for c in columns],
    )


def version_history(records: DataFrame, key: str = "show_id", columns: list[str] | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Versions of each key ordered by (export time, file, record).

    A record opens a version unless all its other columns equal those of the
    record just before it (NULL equal to NULL). ``valid_to`` is the next
    version's ``valid_from``.

    The records are range-partitioned in that order, so a key with very many
    records spans several partitions; every window is partitioned by (sort
    partition, key) and so never holds more than one partition. What crosses
    a partition boundary (the previous record, earlier versions, the next
    version's start) comes from summaries with one row per partition or per
    (partition, key).
    """
    columns = columns or BRONZE_COLUMNS
    values = [c for c in columns if c != key]
    order = [col(key), *[F.col(c) for c in ORDER_COLUMNS]]
    keyed = records.where(col(key).isNotNull()).select(
        col(key).alias("_k"), *[F.col(c) for c in ORDER_COLUMNS], F.struct(*[col(c) for c in values]).alias("_v")
    )
    ordered = keyed.repartitionByRange(partitions, "_k", *ORDER_COLUMNS) if partitions else keyed.orderBy(
        "_k", *ORDER_COLUMNS)
    if partitions:
        ordered = ordered.sortWithinPartitions("_k", *ORDER_COLUMNS)
    shared_dir(records.sparkSession)
    rows = ordered.withColumn("_pid", F.spark_partition_id()).checkpoint()

    local = Window.partitionBy("_pid", "_k").orderBy(*ORDER_COLUMNS)
    rows = rows.withColumn("_prev", F.lag("_v").over(local)).withColumn("_first", F.row_number().over(local) == 1)

    last = rows.groupBy("_pid").agg(F.max(F.struct(F.col("_k"), *[F.col(c) for c in ORDER_COLUMNS], "_v")).alias("_last"))
    carried = last.select(
        "_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_before")
    )
    rows = rows.join(F.broadcast(carried), "_pid", "left")
    before = F.when(F.col("_before._k") == F.col("_k"), F.col("_before._v"))
    previous = F.when(F.col("_first"), before).otherwise(F.col("_prev"))
    flagged = rows.withColumn("_starts", F.coalesce(~previous.eqNullSafe(F.col("_v")), F.lit(True)))
    flagged = flagged.withColumn("_starts", F.when(previous.isNull(), F.lit(True)).otherwise(F.col("_starts")))

    starts = flagged.where("_starts").select("_pid", "_k", *ORDER_COLUMNS)
    summary = starts.groupBy("_pid", "_k").agg(
        F.count(F.lit(1)).alias("_n"), F.min("exported_at").alias("_first_from")
    )
    across = Window.partitionBy("_k").orderBy("_pid")
    summary = summary.select(
        "_pid", "_k",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead("_first_from").over(across).alias("_next_from"),
    )
    within = Window.partitionBy("_pid", "_k").orderBy(*ORDER_COLUMNS)
    numbered = starts.join(summary, ["_pid", "_k"]).select(
        F.col("_k").alias(key),
        (F.col("_offset") + F.row_number().over(within)).cast("int").alias("version"),
        "file_id",
        "record_no",
        F.col("exported_at").alias("valid_from"),
        F.coalesce(F.lead("exported_at").over(within), F.col("_next_from")).alias("valid_to"),
    )
    return numbered


def null_share_drift(before: DataFrame, after: DataFrame, columns: list[str], scale: int = 2) -> DataFrame:
    """NULL percentage of each column in two inputs and the change between them."""
    def shares(df: DataFrame, name: str) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
        structs = [
            F.struct(F.lit(c).alias("column_name"), exact_percent(F.col(f"n{i}"), F.col("_rows"), scale).alias(name))
            for i, c in enumerate(columns)
        ]
        return df.agg(*aggs).select(rows_of_structs(*structs))

    joined = shares(before, "bronze_null_percent").join(shares(after, "drops_null_percent"), "column_name")
    change = F.round(F.col("drops_null_percent") - F.col("bronze_null_percent"), scale)
    return joined.select("column_name", "bronze_null_percent", "drops_null_percent", change.alias("change"))

