"""Finding the same title catalogued twice.

Near-duplicate synopses use MinHash signatures with banded locality-sensitive
hashing. Identical synopses are collapsed first (partially, inside each task),
so a synopsis repeated on many rows is shingled, signed and compared once. Rows meet
only through band buckets, where a small sketch of each text rules out most partners
without its shingles. What remains is compared by exact Jaccard similarity before it
is reported.

Title clusters are connected components of the graph linking show_ids to
normalised (title, type, year) keys, found by minimum-label propagation: each
round is two partially aggregated groupings, so a key shared by a huge number
of rows is combined inside each task, and the labels are checkpointed to the
shared folder every round to keep the plan short.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawlens.functions.columns import col, count_rows
from rawlens.session import fresh_dir, shared_dir

DEFAULT_BANDS = 10
DEFAULT_ROWS_PER_BAND = 4


def words_of(text: Column) -> Column:
    """Lower-cased runs of non-white-space characters."""
    return F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda w: w != F.lit(""))


def word_shingles(words: Column, size: int = 3) -> Column:
    """Distinct runs of ``size`` consecutive words; empty below ``size`` words.

    The words are bound to a lambda variable, so they are split once per row, not
    wherever the runs refer to them.
    """
    def runs(w: Column) -> Column:
        starts = F.slice(F.sequence(F.lit(0), F.size(w)), 1, F.greatest(F.size(w) - size + 1, F.lit(0)))
        return F.array_distinct(F.transform(starts, lambda i: F.concat_ws(" ", *[F.get(w, i + k) for k in range(size)])))

    return F.get(F.transform(F.array(words), runs), F.lit(0))


def minhash_signatures(texts: DataFrame, keys: list[str], shingles: str, num_hashes: int) -> DataFrame:
    """``(*keys, _sig, _n, _odd0, _odd1)``: a MinHash signature and a parity sketch of each text.

    ``_sig`` holds the minimum of ``num_hashes`` seeded hashes over the text's shingles, ``_n``
    their number. In the 128 bits of ``_odd0`` and ``_odd1`` each shingle flips one.

    The shingles are exploded and each seed's minimum is an ordinary ``min``
    aggregate, so the hashing runs in generated code; rows of one text sit in
    one task, so the aggregate combines them before any shuffle.
    """
    # A plain explode would have Spark test each array for emptiness first, and so build it twice.
    exploded = texts.select(*keys, F.explode_outer(shingles).alias("_s")).where(F.col("_s").isNotNull())
    mins = [F.min(F.xxhash64(F.lit(i), F.col("_s"))).alias(f"_m{i}") for i in range(num_hashes)]
    place = F.xxhash64(F.lit(-1), F.col("_s")).bitwiseAND(F.lit(127)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)))
    odd = [F.coalesce(F.bit_xor(F.when(F.shiftright(place, 6) == half, bit)), F.lit(0).cast("long")).alias(f"_odd{half}") for half in (0, 1)]
    signed = exploded.groupBy(*keys).agg(*mins, count_rows("_n"), *odd)
    return signed.select(*keys, F.array(*[F.col(f"_m{i}") for i in range(num_hashes)]).alias("_sig"), "_n", "_odd0", "_odd1")


def may_be_similar(a: str, b: str, threshold: float) -> Column:
    """False only if the texts of rows ``a`` and ``b`` surely have a Jaccard similarity below ``threshold``.

    Parity sketches differ in at most as many bits as there are shingles in one text alone,
    and so do the numbers of shingles.
    """
    side = lambda row, name: F.col(f"{row}.{name}")
    bits = sum(F.bit_count(side(a, odd).bitwiseXOR(side(b, odd))) for odd in ("_odd0", "_odd1"))
    apart = F.greatest(bits.cast("long"), F.abs(side(a, "_n") - side(b, "_n")))
    return apart * (1 + threshold) <= (side(a, "_n") + side(b, "_n")) * (1 - threshold) + 1e-6


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def candidate_pairs(banded: DataFrame, threshold: float) -> DataFrame:
    """``a1, a2, b1, b2``: texts of ``banded(_t1, _t2, _n, _odd0, _odd1, buckets)`` that share a bucket and may be similar.

    Most texts of a bucket are only half alike. The join drops their pairs as it meets them, so they are never stored.
    """
    rows = banded.select("_t1", "_t2", "_n", "_odd0", "_odd1", F.explode("buckets").alias("bucket"))
    ordered = F.struct("a._t1", "a._t2") < F.struct("b._t1", "b._t2")
    met = rows.alias("a").join(rows.alias("b").hint("merge"), (F.col("a.bucket") == F.col("b.bucket")) & ordered & may_be_similar("a", "b", threshold))
    return met.select(F.col("a._t1").alias("a1"), F.col("a._t2").alias("a2"), F.col("b._t1").alias("b1"), F.col("b._t2").alias("b2")).distinct()


def near_duplicate_pairs(df: DataFrame, key: str = "show_id", text: str = "description", threshold: float = 0.8,
                         bands: int = DEFAULT_BANDS, rows_per_band: int = DEFAULT_ROWS_PER_BAND) -> DataFrame:
    """Pairs of keys whose texts have word-trigram Jaccard similarity >= ``threshold``.

    Returns ``(<key>_a, <key>_b, similarity)`` with ``a < b``; the similarity
    of two keys is the greatest over their rows. With the default 10 bands of
    4 hashes, a pair at similarity 0.8 becomes a candidate with probability
    0.995 and a pair at 0.3 with probability under 0.08.
    """
    spark, work = df.sparkSession, fresh_dir(df.sparkSession, "near-duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    base = df.where(col(key).isNotNull() & col(text).isNotNull()).select(
        col(key).alias("_key"), col(text).alias("_text"),
        F.xxhash64(col(text)).alias("_t1"), F.xxhash64(F.lit(7), col(text)).alias("_t2"),
    )

    def shingled(rows: DataFrame) -> DataFrame:
        distinct_texts = rows.groupBy("_t1", "_t2").agg(F.any_value("_text").alias("_text"))
        worded = distinct_texts.select("_t1", "_t2", words_of(F.col("_text")).alias("_w"))
        return worded.select("_t1", "_t2", word_shingles(F.col("_w")).alias("_sh"))

    signed = minhash_signatures(shingled(base), ["_t1", "_t2"], "_sh", bands * rows_per_band)
    banded = stored(signed.select("_t1", "_t2", "_n", "_odd0", "_odd1", F.array(*[
        F.xxhash64(F.lit(b), F.slice("_sig", b * rows_per_band + 1, rows_per_band)) for b in range(bands)]).alias("buckets")), "buckets")
    candidates = stored(candidate_pairs(banded, threshold), "candidates")
    met = candidates.select(F.col("a1").alias("_t1"), F.col("a2").alias("_t2")).union(candidates.select("b1", "b2"))
    texts = stored(shingled(base.join(met, ["_t1", "_t2"], "left_semi")), "texts")
    sh_a = texts.select(F.col("_t1").alias("a1"), F.col("_t2").alias("a2"), F.col("_sh").alias("sa"))
    sh_b = texts.select(F.col("_t1").alias("b1"), F.col("_t2").alias("b2"), F.col("_sh").alias("sb"))
    similar = (
        candidates.join(sh_a, ["a1", "a2"]).join(sh_b, ["b1", "b2"])
        .select("a1", "a2", "b1", "b2", jaccard(F.col("sa"), F.col("sb")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    owners = base.select("_key", "_t1", "_t2").distinct().join(banded.select("_t1", "_t2"), ["_t1", "_t2"], "left_semi")
    own_a = owners.select(F.col("_key").alias("ka"), F.col("_t1").alias("a1"), F.col("_t2").alias("a2"))
    own_b = owners.select(F.col("_key").alias("kb"), F.col("_t1").alias("b1"), F.col("_t2").alias("b2"))
    across = similar.join(own_a, ["a1", "a2"]).join(own_b, ["b1", "b2"]).select("ka", "kb", "similarity")
    same_text = (
        own_a.join(own_b, (F.col("a1") == F.col("b1")) & (F.col("a2") == F.col("b2")))
        .where(F.col("ka") < F.col("kb"))
        .select("ka", "kb", F.lit(1.0).alias("similarity"))
    )
    pairs = across.unionByName(same_text).where(F.col("ka") != F.col("kb"))
    ordered = pairs.select(
        F.least("ka", "kb").alias(f"{key}_a"), F.greatest("ka", "kb").alias(f"{key}_b"), "similarity"
    )
    return ordered.groupBy(f"{key}_a", f"{key}_b").agg(F.max("similarity").alias("similarity"))


def match_key_edges(df: DataFrame, key: str = "show_id") -> DataFrame:
    """Distinct (key, match key) links; the match key is lower-cased, trimmed title and type, and year."""
    title = F.lower(F.trim(F.col("title")))
    kind = F.lower(F.trim(F.col("type")))
    year = F.col("release_year")
    return (
        df.where(col(key).isNotNull() & title.isNotNull() & kind.isNotNull() & year.isNotNull())
        .select(col(key).alias("node"), F.struct(title.alias("t"), kind.alias("k"), year.alias("y")).alias("mk"))
        .distinct()
    )


def connected_labels(edges: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node reachable through shared match keys.

    Labels move node -> key -> node each round, keeping the minimum, and then
    jump one step along the label chain (a node takes its label's label), so
    long chains settle in about logarithmically many rounds; the loop stops
    when a round changes nothing. Each round's labels are written below the shared
    folder and read back, so lineage never grows. Joins are merged, as a broadcast
    would send the labels through the driver in every round.
    """
    spark = edges.sparkSession
    work = fresh_dir(spark, "components")
    edges.write.parquet(f"{work}/edges")
    edges = spark.read.parquet(f"{work}/edges")
    labels = edges.select("node").distinct().withColumn("label", F.col("node"))
    for rnd in count():
        key_labels = edges.join(labels.hint("merge"), "node").groupBy("mk").agg(F.min("label").alias("label"))
        offered = edges.join(key_labels.hint("merge"), "mk").select("node", "label")
        propagated = offered.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        # Pointer jumping: a node also takes its label's label, halving long chains each round.
        hop = propagated.select(F.col("node").alias("_via"), F.col("label").alias("_hop"))
        new_labels = propagated.join(hop.hint("merge"), propagated["label"] == hop["_via"], "left").select(
            "node", F.least("label", F.coalesce("_hop", "label")).alias("label")
        )
        path = f"{work}/labels-{rnd}"
        new_labels.write.parquet(path)
        new_labels = spark.read.parquet(path)
        changed = (
            new_labels.join(labels.withColumnRenamed("label", "old").hint("merge"), "node")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = new_labels
        if changed == 0:
            return labels


def title_clusters(df: DataFrame, key: str = "show_id") -> DataFrame:
    """``(<key>, cluster_id, cluster_size)`` for keys in clusters of two or more."""
    edges = match_key_edges(df, key)
    # Most titles share their match key with no other; only the rest takes part in the rounds.
    shared = edges.groupBy("mk").agg(count_rows("held")).where(F.col("held") > 1)
    labels = connected_labels(edges.join(shared.hint("merge"), "mk", "left_semi"))
    sizes = labels.groupBy("label").agg(count_rows("cluster_size")).where(F.col("cluster_size") >= 2)
    return labels.join(sizes.hint("merge"), "label").select(
        F.col("node").alias(key), F.col("label").alias("cluster_id"), "cluster_size"
    )
