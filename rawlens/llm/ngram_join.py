"""Join documents with similar word n-grams through MinHash signatures.

Each document is the set of its five-word shingles. Its signature has a label in
each of several trees; documents with the same label prefix are candidates. One prefix
length holds for all: the longest at which pairs at the wanted similarity meet in some
tree with the wanted probability. Candidates are then compared exactly.

Documents with equal sets form one class and are compared once. Candidates of a
tree node are compared where their sets are, in blocks of bounded size; only
totals and group names leave a block, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from rawlens.llm.components import connected_components
from rawlens.session import shared_dir

WORDS = 5
TREES = 12
LABEL = 8
#: Documents of one tree node that a task compares at once; larger nodes are split into pairs of blocks.
BLOCK = 256


def prefix_length(trees: int, label: int, similarity: float, recall: float) -> int:
    """The longest prefix at which similar pairs meet in some tree often enough."""
    length = label
    while length > 1 and 1 - (1 - similarity ** length) ** trees < recall:
        length -= 1
    return length


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the five-word shingles; a shorter text is one shingle, an empty one has none."""
    found = (text or "").encode().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(WORDS, len(found))
    mixed = np.zeros(len(found) - width + 1, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:len(found) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _signatures(length: int):
    rng = np.random.default_rng(1)
    factors = rng.integers(1, 2 ** 63, TREES * length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints, labels = [], []
            for text in batch["text"]:
                own = shingle_set(text)
                prints.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                least = np.array([((own * f) ^ ((own * f) >> np.uint64(32))).min() for f in factors]) if len(own) else factors
                labels.append([xxhash.xxh3_64_intdigest(part.tobytes(), seed=tree) - 2 ** 63
                               for tree, part in enumerate(least.reshape(TREES, length))])
            yield pd.DataFrame({"id": batch["id"], "mark": batch["mark"], "print": prints, "labels": labels})

    return sign


def similar_sets(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sets reach the threshold, as a matrix."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, where, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[where] > 1
    owner, (_, column) = owner[shared], np.unique(where[shared], return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        lo, hi = np.searchsorted(column, (start, start + step))
        present = np.zeros((len(sets), step), np.float32)
        present[owner[lo:hi], column[lo:hi] - start] = 1
        common += present @ present.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6


def least_linked(linked: np.ndarray) -> np.ndarray:
    """The smallest member that each one hangs together with, by a matrix of links."""
    group = np.arange(len(linked))
    while True:
        least = np.minimum(group, np.where(linked, group[None, :], len(linked)).min(axis=1))
        if (least == group).all():
            return group
        group = least


def _place_sets(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Put each candidate's set into every block pair of its nodes."""
    for batch in rows:
        out = []
        for row in batch.itertuples(index=False):
            own = shingle_set(row.text).tobytes()
            if xxhash.xxh3_128_digest(own) != row.print:
                continue  # another row that has the same id
            for tree, label, blocks in row.nodes:
                block = row.print[0] * 256 + row.print[1]
                for other in range(blocks):
                    low, high = sorted((block % blocks, other))
                    out.append((tree, label, low, high, block % blocks, row.print, row.labels, row.copies, own))
        yield pd.DataFrame(out, columns=["tree", "label", "low", "high", "block", "print", "labels", "copies", "shingles"])


PLACED = ("tree long, label long, low long, high long, block long, print binary, labels array<long>, copies long, "
          "shingles binary")


def _compare(threshold: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of each set in a node, and the smallest set it hangs together with there."""
        rows = rows.drop_duplicates("print").sort_values("print", ignore_index=True)
        linked = similar_sets([np.frombuffer(s, np.uint64) for s in rows["shingles"]], threshold)
        np.fill_diagonal(linked, False)
        if rows["low"][0] != rows["high"][0]:
            block = rows["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        labels = np.stack(rows["labels"].to_numpy())
        new = linked.copy()
        for tree in range(rows["tree"][0]):  # a pair counts in the first tree where it meets
            new &= labels[:, tree][:, None] != labels[:, tree][None, :]
        prints = rows["print"].to_numpy()
        return pd.DataFrame({"print": prints, "links": new @ rows["copies"].to_numpy(), "near": prints[least_linked(linked)]})

    return compare


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                      recall: float = 0.995) -> DataFrame:
    """One row per document: ``id, group_id, class_id, links, mark``.

    ``links`` counts the other documents whose shingle sets have at least the given
    Jaccard similarity. ``group_id`` is the smallest id that links lead to, and
    ``class_id`` the smallest id with an equal set. A text without a word is
    similar to nothing. Ids are integers; rows that share an id are documents of
    their own, told apart by ``mark``, a hash of the text. Rows without an id are left out.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("mark")).where("id IS NOT NULL")
    signed = texts.mapInPandas(_signatures(prefix_length(TREES, LABEL, similarity, recall)),
                               "id long, mark long, print binary, labels array<long>").checkpoint()
    classes = (signed.where("print IS NOT NULL").groupBy("print")
               .agg(F.min(F.struct("id", "labels")).alias("first"), F.count("*").alias("copies"))
               .select("print", "first.id", "first.labels", "copies").checkpoint())
    nodes = classes.select("print", F.posexplode("labels").alias("tree", "label"))
    # A node that holds the same documents in several trees is compared in the first of them.
    crowded = (nodes.groupBy("tree", "label").agg(F.count("*").alias("n"), F.min("print").alias("least"), F.max("print").alias("most"),
                                                 F.bit_xor(F.xxhash64("print")).alias("who"))
               .where("n > 1").groupBy("n", "least", "most", "who").agg(F.min(F.struct("tree", "label")).alias("node"))
               .select("node.*", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    places = (nodes.join(crowded, ["tree", "label"]).groupBy("print")
              .agg(F.collect_list(F.array(F.col("tree").cast("long"), "label", "blocks")).alias("nodes")))
    compared = (texts.join(classes.join(places, "print"), "id").mapInPandas(_place_sets, PLACED)
                .groupBy("tree", "label", "low", "high")
                .applyInPandas(_compare(similarity), "print binary, links long, near binary").checkpoint())
    groups = (connected_components(compared.select(F.col("print").alias("a"), F.col("near").alias("b")))
              .join(classes.select("print", "id"), F.col("node") == F.col("print")))
    named = groups.join(groups.groupBy("component").agg(F.min("id").alias("group_id")), "component").select("print", "group_id")
    about = (classes.select("print", F.col("id").alias("class_id"), "copies")
             .join(compared.groupBy("print").agg(F.sum("links").alias("linked")), "print", "left").join(named, "print", "left")
             .select("print", "class_id", "group_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return signed.select("id", "mark", "print").join(about, "print", "left").select(
        "id", F.coalesce("group_id", "class_id", "id").alias("group_id"), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"), "mark")


def keep_first_of_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that are similar to one with a smaller id, directly or through others.

    Rows that share an id are judged one by one; those equal in id and text stay or go together.
    """
    later = (similar_documents(docs, id_col, text_col, **options).where("id <> group_id")
             .select(F.col("id").alias("of"), F.col("mark").alias("with")).distinct())
    return (docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("mark"))
            .join(later, (F.col("id") == F.col("of")) & (F.col("mark") == F.col("with")), "left_anti").select("row.*"))
