"""Mix sources to target weights by dependent (pivotal) rounding.

Every document of a source gets the same expected number of copies, the source's
target size over its actual size. The whole part is certain. The fractional part
is rounded by pivotal sampling: two documents at a time pass expected words to
each other, in a random direction that keeps both expectations, until one of
them is settled at no extra copy or one. The sum of expected words never
changes, so a source misses its target by at most its last open document.

Pairs are settled inside blocks of bounded size. Each block leaves one open
document, and those meet in the next level's blocks: a reduction tree.

What the last document of a source leaves open is made up for by smaller ones: a few
of each order of size change their minds, larger ones first, as far as they fit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from rawlens.llm.text import unit_interval, word_count
from rawlens.session import shared_dir

#: Documents settled by one block; also the fan-in of the reduction tree.
BLOCK = 256
#: Documents of each order of size (power of two) in a source that may make up for its last one.
SPARE = 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   cap: float = 2.0) -> DataFrame:
    """One row per source: ``source, source_size, units, target``.

    ``sizes`` has ``source``, ``size`` and ``rows`` (how many equal rows a row
    stands for). Sources take ``weights`` in code-point order, NULL last,
    starting over when they run out. They share ``share`` times the total size
    by weight; no target exceeds ``cap`` times its source's size, and what a
    capped source leaves is shared among the others. The common level that
    achieves this is the largest of the levels at which the k smallest
    cap-to-weight ratios are capped.
    """
    totals = sizes.groupBy("source").agg(
        F.coalesce(F.sum(F.col("size") * F.col("rows")), F.lit(0)).alias("source_size"), F.count("*").alias("units"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = (totals.withColumn("weight", F.get(cycle, rank % len(weights)))
                .withColumn("most", F.col("source_size") * cap))
    by_ratio = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    capped_before = F.coalesce(F.sum("most").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - capped_before) / open_weight
    return (weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "units", F.least("most", F.col("level") * F.col("weight")).alias("target")))


def _settle(items: Column, seed: int) -> Column:
    """Fold a block: pair the open document with the next one until one is left."""

    def step(acc: Column, new: Column) -> Column:
        held = acc["held"]
        up = F.least(held["weight"] - held["mass"], new["mass"])
        down = F.least(held["mass"], new["weight"] - new["mass"])
        gains = unit_interval(held["key"], new["key"], F.lit(seed)) * (up + down) < down
        held_settles = F.when(gains, held["weight"] - held["mass"] <= new["mass"]).otherwise(
            held["mass"] <= new["weight"] - new["mass"])
        moved = F.when(gains, up).otherwise(-down)
        settles = F.when(held_settles, held).otherwise(new)
        extra = ((gains == held_settles) & (settles["weight"] > 0)).cast("int")
        still_open = F.when(held_settles, new.withField("mass", new["mass"] - moved)).otherwise(
            held.withField("mass", held["mass"] + moved))
        return F.struct(still_open.alias("held"),
                        F.concat(acc["done"], F.array(F.struct(settles["doc"].alias("doc"), extra.alias("extra")))).alias("done"))

    first = F.get(items, F.lit(0))
    none = F.filter(F.array(F.struct(first["doc"].alias("doc"), F.lit(0).alias("extra"))), lambda _: F.lit(False))
    return F.aggregate(F.slice(items, F.lit(2), F.size(items)), F.struct(first.alias("held"), none.alias("done")), step)


def _made_up(settled: DataFrame, left: DataFrame) -> DataFrame:
    """``settled`` after small documents have made up for the words by which sources miss their targets.

    ``left`` has ``of`` (a source) and ``miss``, the words still to take (negative: to give back).
    """
    weight = F.col("doc.size") * F.col("doc.rows")
    fits = (weight > 0) & (weight <= F.abs("miss")) & (F.col("extra") == (F.col("miss") < 0).cast("int"))
    order = Window.partitionBy("source", F.length(F.bin(weight))).orderBy(F.xxhash64("doc.id", "doc.size"), "doc.id")
    spare = (settled.join(left, F.col("source").eqNullSafe(F.col("of"))).where(fits)
             .withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= SPARE)
             .groupBy("source").agg(F.abs(F.first("miss")).alias("miss"), F.sort_array(F.collect_list(F.struct(
                 weight.alias("weight"), F.col("doc.id").alias("id"), F.col("doc.size").alias("size"))), asc=False).alias("items")))

    def take(acc: Column, item: Column) -> Column:
        fit = item["weight"] <= acc["miss"]
        return F.struct(F.when(fit, acc["miss"] - item["weight"]).otherwise(acc["miss"]).alias("miss"),
                        F.when(fit, F.concat(acc["items"], F.array(item))).otherwise(acc["items"]).alias("items"))

    start = F.struct(F.col("miss").alias("miss"), F.slice("items", 1, 0).alias("items"))
    changed = (spare.select("source", F.explode(F.aggregate("items", start, take)["items"]).alias("item"))
               .select(F.struct("source", "item.id", "item.size").alias("change")))
    own = F.struct("source", F.col("doc.id").alias("id"), F.col("doc.size").alias("size"))
    return settled.join(changed, own.eqNullSafe(F.col("change")), "left").select(
        "source", "doc", F.when(F.col("change").isNull(), F.col("extra")).otherwise(1 - F.col("extra")).alias("extra"))


def choose_copies(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, cap: float = 2.0,
                  seed: int = 0) -> DataFrame:
    """How many copies of each document the mix takes.

    ``sizes`` has ``id``, ``source`` and ``size`` (words). Returns one row per
    input row: ``id, source, size, source_size, target, copies``. ``copies``
    never exceeds ``cap`` rounded up. The choice depends on ids, sizes and
    ``seed`` only. Rows equal in all three columns are one document and share
    their fate; an empty document gets no extra copy; no rows give no rows.
    """
    spark = sizes.sparkSession
    shared_dir(spark)
    units = sizes.groupBy("id", "source", "size").agg(F.count("*").alias("rows")).checkpoint()
    targets = source_targets(units, weights, share, cap).checkpoint()
    blocks = F.ceil(F.col("units") / BLOCK)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    weight = (F.col("size") * F.col("rows")).cast("double")
    key = F.xxhash64("id", "size", F.lit(seed))
    level = (units.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .select("source", F.pmod(key, blocks).alias("node"), F.struct(
                 (-weight).alias("order"), key.alias("key"), weight.alias("weight"),
                 ((expected - F.floor(expected)) * weight).alias("mass"),
                 F.struct("id", "size", "rows", "source_size", "target", F.floor(expected).alias("whole")).alias("doc"),
             ).alias("item")))
    nodes = targets.agg(F.max(blocks)).first()[0] or 0
    settled = []
    while True:
        folded = (level.groupBy("source", "node").agg(F.sort_array(F.collect_list("item")).alias("items"))
                  .select("source", "node", _settle(F.col("items"), seed).alias("out")).checkpoint())
        settled.append(folded.select("source", F.explode("out.done").alias("d")).select("source", "d.doc", "d.extra"))
        level = folded.select("source", F.floor(F.col("node") / BLOCK).alias("node"), F.col("out.held").alias("item"))
        if nodes <= 1:
            break
        nodes = -(-nodes // BLOCK)
    # The last one falls to the side on which most of its source's documents can make up for it.
    last = ((F.col("item.weight") > 0) & (F.col("item.doc.target") / F.col("item.doc.source_size") - F.col("item.doc.whole") >= 0.5))
    ends = level.select("source", "item", F.coalesce(last, F.lit(False)).cast("int").alias("extra")).checkpoint()
    left = ends.select(F.col("source").alias("of"), (F.col("item.mass") - F.col("extra") * F.col("item.weight")).alias("miss"))
    return (_made_up(reduce(DataFrame.unionByName, settled), left).unionByName(ends.select("source", "item.doc", "extra"))
            .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("doc.rows"))))
            .select("doc.id", "source", "doc.size", "doc.source_size", "doc.target",
                    (F.col("doc.whole") + F.col("extra")).alias("copies")))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                  **options) -> DataFrame:
    """The mixed corpus: every document as often as :func:`choose_copies` takes it.

    Columns are those of ``docs``. A NULL text has no words.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"))
    taken = (choose_copies(keyed.select("id", "source", "size"), **options).where("copies > 0")
             .select(F.struct("id", "source", "size").alias("of"), "copies").distinct())
    return (keyed.withColumn("own", F.struct("id", "source", "size"))
            .join(taken, F.col("own").eqNullSafe(F.col("of")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))
