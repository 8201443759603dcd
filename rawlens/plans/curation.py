"""From the bronze table to tables fit for cleaning: failing rows set aside, and one record per title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawlens.functions.columns import col, count_rows
from rawlens.functions.text import is_padded
from rawlens.operators.similarity import title_clusters
from rawlens.plans.report import DEFAULT_REQUIRED, DEFAULT_TEXT
from rawlens.session import fresh_dir
from rawlens.sources.tables import read_table, replace_table

PASSING_TABLE, QUARANTINE_TABLE = "passing_titles", "quarantined_titles"
TITLE_MAP_TABLE, KEYLESS_TABLE = "title_map", "keyless_titles"
#: Copies of one row that a task makes at once.
COPIES = 10_000


def repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    """Every row ``times`` times. Copies of a very frequent row are dealt to several tasks."""
    counted = df.withColumn("_times", times.cast("long")).where("_times > 0")
    few = counted.where(F.col("_times") <= COPIES)
    lots = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_times") - 1, F.lit(COPIES).cast("long")))
    many = counted.where(F.col("_times") > COPIES).withColumn("_from", lots).repartition("_from")
    many = many.withColumn("_times", F.least(F.col("_times") - F.col("_from"), F.lit(COPIES))).drop("_from")
    return few.unionByName(many).withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_times").cast("int")))).drop("_times", "_copy")


def label_failures(df: DataFrame, key: str = "show_id", required: list[str] | None = None, text_cols: list[str] | None = None) -> DataFrame:
    """Every row with ``failed_checks``, the labels ``check/column`` that apply to it, in order.

    A row fails ``duplicate_rows/*`` as a further copy of another one, ``duplicate_keys/<key>`` if a different
    row has its key (NULL equals NULL), ``null_values/C`` and ``untrimmed_text/C`` by its own values. Rows
    without a label together pass all these checks.
    """
    distinct = df.groupBy(*[col(c) for c in df.columns]).agg(count_rows("_n"))
    clashes = distinct.groupBy(col(key).alias("_key")).agg(count_rows("_rows")).where("_rows > 1").select("_key", F.lit(True).alias("_clash"))
    labelled = distinct.join(clashes, col(key).eqNullSafe(F.col("_key")), "left")
    checks = [(f"duplicate_keys/{key}", F.col("_clash").isNotNull())]
    checks += [(f"null_values/{c}", col(c).isNull()) for c in required or DEFAULT_REQUIRED]
    checks += [(f"untrimmed_text/{c}", is_padded(col(c))) for c in text_cols or DEFAULT_TEXT]
    own = F.array_sort(F.array_compact(F.array(*[F.when(applies, F.lit(label)) for label, applies in checks])))
    labelled = labelled.select(*[col(c) for c in df.columns], "_n", own.alias("failed_checks"))
    copies = labelled.withColumn("failed_checks", F.array_sort(F.array_append("failed_checks", F.lit("duplicate_rows/*"))))
    return labelled.drop("_n").unionByName(repeat_rows(copies, F.col("_n") - 1).drop("_n"))


def quarantine_rows(df: DataFrame, root: str | None = None) -> DataFrame:
    """Store passing and failing rows in tables of their own and return the failing ones.

    Both tables (``passing_titles``; ``quarantined_titles`` with ``failed_checks``) are replaced. What is read stays as it is.
    """
    spark = df.sparkSession
    root = root or fresh_dir(spark, "quarantine")
    label_failures(df).write.parquet(f"{root}/labelled")
    labelled = spark.read.parquet(f"{root}/labelled")
    replace_table(labelled.where(F.size("failed_checks") == 0).drop("failed_checks"), PASSING_TABLE, f"{root}/passing")
    replace_table(labelled.where(F.size("failed_checks") > 0), QUARANTINE_TABLE, f"{root}/failing")
    return read_table(spark, QUARANTINE_TABLE)


def merge_titles(df: DataFrame, root: str | None = None, key: str = "show_id") -> DataFrame:
    """One record per title, merged from all its rows, under all its keys.

    Keys that share a normalised title, type and year are one title, also through others
    in between. Its record has the least of its keys, and in every other column a value that one of its rows holds: one
    with text and without padding, if there is any. It is NULL only where all rows are. ``merged_ids`` and ``merged_rows``
    count keys and rows. Two tables are replaced: ``title_map``, from each key to the one that stays, and
    ``keyless_titles``, the rows without a key.
    """
    spark = df.sparkSession
    root = root or fresh_dir(spark, "titles")
    keyed = df.where(col(key).isNotNull())
    clusters = title_clusters(df, key).select(col(key), F.col("cluster_id"))
    survivors = keyed.select(col(key)).distinct().join(clusters, key, "left").select(col(key), F.coalesce("cluster_id", col(key)).alias("surviving_id"))
    replace_table(survivors, TITLE_MAP_TABLE, f"{root}/map")
    replace_table(df.where(col(key).isNull()), KEYLESS_TABLE, f"{root}/keyless")
    survivors = read_table(spark, TITLE_MAP_TABLE)

    def best(name: str) -> Column:
        text = col(name).cast("string")
        ranked = F.struct((text == "").alias("empty"), is_padded(text).alias("padded"), col(name).alias("value"))
        return F.min(F.when(col(name).isNotNull(), ranked)).getField("value").alias(name)

    others = [c for c in df.columns if c != key]
    merged = keyed.join(survivors, key).groupBy("surviving_id").agg(*map(best, others), count_rows("merged_rows"))
    ids = survivors.groupBy("surviving_id").agg(count_rows("merged_ids"))
    return merged.join(ids, "surviving_id").select(
        *[F.col("surviving_id").alias(key) if c == key else col(c) for c in df.columns], "merged_ids", "merged_rows")
