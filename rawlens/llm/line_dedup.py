"""Remove lines that repeat, exactly or nearly, anywhere in a corpus.

1. Every distinct line gets a MinHash signature over all its character shingles.
   All copies of a line fall together here.
2. Signatures meet in the buckets of several bands.
3. All lines of a bucket are compared by the exact Jaccard similarity of their shingles.
   Crowded buckets are split into pairs of blocks, so a task holds few lines at once. Only
   links that join the similar lines of a block leave it, never all pairs.
4. Union-find joins what is linked, and one line of each component stays: the
   first one in the document with the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from rawlens.llm.bloom import flag_possible
from rawlens.llm.components import connected_components
from rawlens.llm.ngram_join import least_linked, similar_sets
from rawlens.llm.text import let
from rawlens.session import shared_dir

#: Characters in a shingle. Hashes of one, two and four characters are joined to hashes of twice as many.
SHINGLE = 8
FACTORS = [(1, np.uint64(0x9E3779B97F4A7C15)), (2, np.uint64(0xC2B2AE3D27D4EB4F)), (4, np.uint64(0x165667B19E3779F9))]
SIMILARITY = 0.8
#: Lines whose shingles are hashed at once.
HASHED = 256
#: Lines in a block. Larger buckets are split, and every two blocks are compared.
BLOCK = 256
#: So many lines are compared pair by pair, more by a matrix of their shingles.
FEW = 12
#: Links that a task hands on at once.
SENT = 10000
#: Flipping these bits orders the hashes anew, which is as good as hashing again and far
#: quicker. The first four bits differ in all, so the minima sample a line evenly.
FLIPS = [np.uint64(i << 60 | 0x0F1E2D3C4B5A6978 * (2 * i + 1) % (1 << 60)) for i in range(16)]
#: Columns with four minima each, cut to 16 bits.
PACKED = ["s0", "s1", "s2", "s3"]
#: Sixteen minima stand in a square; its rows, columns and two sets of diagonals are
#: the bands. Two of them share at most one minimum, so they nearly vote alone.
SIDE = 4
BANDS = ([[SIDE * i + j for j in range(SIDE)] for i in range(SIDE)] + [[SIDE * j + i for j in range(SIDE)] for i in range(SIDE)]
         + [[SIDE * j + (i + j) % SIDE for j in range(SIDE)] for i in range(SIDE)])


def _lines(docs: DataFrame) -> DataFrame:
    """``id, place, line, key`` of every line that has a word."""
    return (docs.where("id IS NOT NULL").select("id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
            .where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("key", F.xxhash64("line")))


def _shingles(lines: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all shingles of some lines at a time, and where those of each line start. A shorter line is its own only shingle."""
    for i in range(0, len(lines), HASHED):
        padded = [line.ljust(SHINGLE, "\uffff") for line in lines[i:i + HASHED]]
        sizes = np.fromiter(map(len, padded), np.int64, len(padded))
        hashes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        within = np.ones(len(hashes), bool)
        within[np.cumsum(sizes)[:, None] - np.arange(1, SHINGLE)] = False
        for width, factor in FACTORS:
            hashes = hashes[:-width] * factor + hashes[width:]
        hashes = hashes[within[:len(hashes)]]
        hashes = (hashes ^ hashes >> np.uint64(32)) * FACTORS[0][1]
        yield hashes ^ hashes >> np.uint64(29), np.cumsum(sizes - SHINGLE + 1) - (sizes - SHINGLE + 1)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``key`` and the sixteen minima of every line."""
    for batch in batches:
        minima = [np.stack([np.minimum.reduceat(hashes ^ flip, starts) for flip in FLIPS], axis=1).astype("<u2")
                  for hashes, starts in _shingles(batch["line"].tolist())]
        if minima:
            packed = np.concatenate(minima).view("<i8")
            yield pd.DataFrame({"key": batch["key"]} | {c: packed[:, i] for i, c in enumerate(PACKED)})


def _linked(keys: list[int], sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join all similar lines, as few as that takes."""
    if len(keys) > FEW:
        yield from ((keys[i], keys[j]) for i, j in enumerate(least_linked(similar_sets(sets, SIMILARITY))) if i != j)
        return
    group = list(range(len(keys)))
    for i, j in combinations(range(len(keys)), 2):
        least, most = sorted((len(sets[i]), len(sets[j])))
        if group[i] != group[j] and least >= SIMILARITY * most:
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if common >= SIMILARITY * (least + most - common) - 1e-6:
                group = [group[i] if g == group[j] else g for g in group]
                yield keys[i], keys[j]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links ``a, b`` between similar lines of one meeting; rows arrive in the order of meetings."""
    def rows() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            sets = (np.unique(own) for hashes, starts in _shingles(batch["line"].tolist()) for own in np.split(hashes, starts[1:]))
            yield from zip(batch["meeting"].tolist(), batch["key"].tolist(), sets)

    links: list[tuple[int, int]] = []
    for _, members in groupby(rows(), itemgetter(0)):
        _, keys, sets = zip(*members)
        links += _linked(keys, sets)
        if len(links) >= SENT:
            yield pd.DataFrame(links, columns=["a", "b"])
            links = []
    yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _similar_lines(lines: DataFrame) -> DataFrame:
    """``node, component`` of every line ``key`` that is similar to another one."""
    signed = lines.select("key", "line").mapInPandas(_sign, "key long, s0 long, s1 long, s2 long, s3 long").dropDuplicates(["key"]).checkpoint()
    minimum = lambda i: F.shiftright(PACKED[i // 4], 16 * (i % 4)).bitwiseAND(F.lit(0xFFFF))
    buckets = signed.select("key", F.explode(F.array(*[
        F.xxhash64(F.lit(b), *map(minimum, band)) for b, band in enumerate(BANDS)])).alias("bucket"))
    # Buckets of several bands that hold the same lines are compared once.
    crowded = (buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("who")).where("n > 1")
               .groupBy("n", "who").agg(F.min("bucket").alias("bucket")).select("bucket", F.ceil(F.col("n") / BLOCK).alias("blocks")).checkpoint())
    members = flag_possible(buckets, "bucket", crowded).where("possible").join(crowded, "bucket").select("bucket", "key", "blocks").checkpoint()
    block = F.pmod("key", "blocks")
    meetings = (members.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
                .where("blocks = 1 OR block <> other")
                .select("key", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("meeting")))
    shared = members.select("key").distinct()
    texts = (flag_possible(lines.select("key", "line"), "key", shared).where("possible").join(shared, "key", "left_semi")
             .dropDuplicates(["key"]))
    links = (meetings.join(texts, "key").repartition("meeting").sortWithinPartitions("meeting")
             .mapInPandas(_compare, "a long, b long"))
    return connected_components(links)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to remove from ``docs(id, text)``: one row per occurrence.

    Returns ``id, place, kept_id, kept_place``: the line's document and its number
    there from 0, and the same of the line that stays for it. Lines without a word
    never count as repeats.
    """
    shared_dir(docs.sparkSession)
    lines = _lines(docs)
    occurrences = (lines.select("id", "place", "key").join(_similar_lines(lines), F.col("key") == F.col("node"), "left")
                   .select("id", "place", F.coalesce("component", "key").alias("line")))
    kept = occurrences.groupBy("line").agg(F.min(F.struct("id", "place")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    return (occurrences.join(kept, "line").where((F.col("id") != F.col("kept.id")) | (F.col("place") != F.col("kept.place")))
            .select("id", "place", F.col("kept.id").alias("kept_id"), F.col("kept.place").alias("kept_place")))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (the document as given), ``text`` without its repeated lines, and ``removed``, their numbers.

    Lines stay in order. Documents without an id keep their text and play no part
    in finding repeats; rows that share id and text are one document. A NULL text stays
    NULL. A document whose lines all repeat ends up with an empty text.
    """
    name = F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    repeats = repeated_lines(docs.select(name.alias("id"), F.col(text_col).alias("text")))
    removed = repeats.groupBy("id").agg(F.collect_set("place").alias("removed")).checkpoint()
    rows = flag_possible(docs.select(F.struct("*").alias("row"), name.alias("id")), "id", removed)
    lines = F.split(F.col("row").getField(text_col), "\n")
    stay = let(lines, lambda x: F.concat_ws("\n", F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("removed")), lambda i: F.get(x, i))))
    # Documents without repeats skip the join, and with it the shuffle of their texts.
    whole = rows.where("NOT possible").withColumn("removed", F.lit(None).cast("array<int>"))
    checked = rows.where("possible").join(removed, "id", "left")
    return whole.unionByName(checked).select(
        "row", F.when(F.col("removed").isNull(), F.col("row").getField(text_col)).otherwise(stay).alias("text"),
        F.sort_array(F.coalesce("removed", F.array().cast("array<int>"))).alias("removed"))
