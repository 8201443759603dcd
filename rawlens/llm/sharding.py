"""Place documents in shards by a hierarchical weighted hash tree.

A document descends from the region through the rack to the shard. At each level
every child draws an exponential number from the hash of document and child,
scaled by the child's weight, and the smallest draw wins. A child is thus chosen
in proportion to its weight, and a changed weight moves rows only into or out of
the subtrees whose weights changed. Capacity that is added as a subtree of its own
takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from rawlens.llm.text import let, unit_interval
from rawlens.session import shared_dir

#: Shards to a rack and racks to a region in the standard layout.
RACK, REGION = 5, 4
#: Rows that get their place in a shard within one task.
SLOT_GROUP = 50_000
#: Bytes that a record takes besides its text.
OVERHEAD = 16

#: One tree: a (region, rack, shard, weight) for each shard.
Tree = list[tuple[int, int, int, float]]


def standard_tree(shards: int) -> Tree:
    """Equal shards that fill rack after rack and region after region.

    A shard that follows full regions opens a new one, so it takes rows only into itself.
    """
    return [(s // (RACK * REGION), s // RACK, s, 1.0) for s in range(shards)]


def _descend(key: Column, tree: Tree) -> Column:
    """The shard that the key reaches."""
    reached: Column = F.lit(0)
    for depth in range(3):
        weights: dict[tuple[int, int], float] = {}
        for *path, weight in tree:
            edge = (path[depth - 1] if depth else 0, path[depth])
            weights[edge] = weights.get(edge, 0.0) + weight
        nodes = F.array(*[F.struct(F.lit(above).alias("above"), F.lit(child).alias("child"), F.lit(weight).alias("weight"))
                          for (above, child), weight in weights.items() if weight > 0])
        reached = let(reached, lambda parent: F.array_min(F.transform(
            F.filter(nodes, lambda n: n["above"] == parent),
            lambda n: F.struct((-F.log(1 - unit_interval(key, F.lit(depth), n["child"])) / n["weight"]).alias("draw"),
                               n["child"].alias("child"))))["child"])
    return reached


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The place of every document, one row for each.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard``, the
    shard in the ``grown`` tree (NULL without one). Id and tree alone decide the
    shard; NULL counts as one id and a NULL text as an empty one.

    Slots are numbered inside groups of bounded size, each starting where the one
    before it ended, so no task holds a whole shard. Equal rows are numbered
    together and get separate slots.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = (docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
            .groupBy("id", "size", "text_crc32").agg(F.count("*").alias("rows"))
            .withColumn("shard", _descend(F.col("id"), tree))
            .withColumn("grown_shard", _descend(F.col("id"), grown) if grown else F.lit(None).cast("int")).checkpoint())
    groups = -(-rows.count() // SLOT_GROUP) or 1
    rows = rows.withColumn("group", F.pmod(F.xxhash64("id", F.lit("slot")), F.lit(groups)))
    ahead = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "group").agg(F.sum("rows").alias("held"))
              .withColumn("start", F.coalesce(F.sum("held").over(ahead), F.lit(0))).drop("held"))
    before = Window.partitionBy("shard", "group").orderBy("id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
            .join(starts, ["shard", "group"])
            .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)))
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("start") + F.col("before") + F.col("copy")).alias("slot"), "grown_shard"))
