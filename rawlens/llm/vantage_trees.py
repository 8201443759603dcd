"""Nearest neighbours by cosine, with a vantage-point tree in each shard.

Vectors are scaled to length one, where a larger cosine is a smaller distance and
the triangle inequality holds. A node splits its vectors by their distance to a
vantage point. A query leaves out a side whose nearest possible vector is farther
than ``factor`` times the worst neighbour it holds. With factor one only sides
that cannot matter are left out, so the search is exact; smaller factors leave
out more.

Every shard answers every block of queries, and the answers are merged. Shards and
blocks have bounded sizes, so no task holds the whole table or all queries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from rawlens.session import shared_dir

SHARD = 8192
QUERY_BLOCK = 8192
LEAF = 256
#: Cosines this close count as tied while the tree is searched; the reported score is computed anew.
TIE = 1e-12


class VantageTree:
    """A tree over unit vectors that answers many queries at once."""

    def __init__(self, ids: np.ndarray, unit: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.unit = ids[order], unit[order]
        self.root = self._build(np.arange(len(ids)), np.random.default_rng(len(ids)))

    def _build(self, rows: np.ndarray, rng: np.random.Generator):
        if len(rows) <= LEAF:
            return rows
        point = self.unit[rng.choice(rows)]
        away = _distance(self.unit[rows] @ point)
        edge = np.median(away)
        inside = away <= edge
        if inside.all():  # too many equal vectors to split
            return rows
        return point, edge, self._build(rows[inside], rng), self._build(rows[~inside], rng)

    def search(self, ids: np.ndarray, unit: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """For each query the rows of its k nearest vectors but itself (-1: none), and whether each is there."""
        best = np.full((len(ids), k), -np.inf)
        rows = np.full((len(ids), k), len(self.ids))

        def visit(node, queries: np.ndarray) -> None:
            if not len(queries):
                return
            if isinstance(node, np.ndarray):
                near = unit[queries] @ self.unit[node].T
                near[ids[queries][:, None] == self.ids[node][None, :]] = -np.inf
                score = np.concatenate([best[queries], near], axis=1)
                row = np.concatenate([rows[queries], np.broadcast_to(node, near.shape)], axis=1)
                first = np.lexsort((row, -np.round(score / TIE) * TIE), axis=1)[:, :k]
                best[queries] = np.take_along_axis(score, first, axis=1)
                rows[queries] = np.take_along_axis(row, first, axis=1)
                return
            point, edge, inner, outer = node
            away = _distance(unit[queries] @ point)
            inside = away <= edge
            visit(inner, queries[inside])
            visit(outer, queries[~inside])
            reach = factor * _distance(best[queries, -1]) + 1e-9
            visit(outer, queries[inside & (edge - away <= reach)])
            visit(inner, queries[~inside & (away - edge <= reach)])

        visit(self.root, np.arange(len(ids)))
        return rows, np.isfinite(best)


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, factor: float = 1.0, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the k vectors with the largest cosine, nearest first.

    Ties go to the smaller id. Vectors that are NULL, zero, or hold NULL, NaN or
    infinite components take no part, on either side; neither does a query's own
    id. All vectors must have the same length. With fewer than k candidates all are
    returned. Repeated rows of one id count once.
    """
    shared_dir(vectors.sparkSession)

    def sound(rows: DataFrame) -> DataFrame:
        wide = F.col(vector_col).cast("array<double>")
        fine = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.select(F.col(id_col).cast("long").alias("id"), wide.alias("vector"))
                .where(fine & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull()).dropDuplicates(["id"]))

    def answer(key: tuple, shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if shard.empty or block.empty:
            return pd.DataFrame(columns=columns)
        base, asked = _matrix(shard["vector"]), _matrix(block["vector"])
        tree = VantageTree(shard["id"].to_numpy(), _unit(base))
        base = base[np.argsort(shard["id"].to_numpy(), kind="stable")]
        found, there = tree.search(block["id"].to_numpy(), _unit(asked), k, factor)
        query, place = np.nonzero(there)
        one, other = asked[query], base[found[query, place]]
        score = (one * other).sum(axis=1) / (np.sqrt((one * one).sum(axis=1)) * np.sqrt((other * other).sum(axis=1)))
        return pd.DataFrame(dict(zip(columns, (block["id"].to_numpy()[query], tree.ids[found[query, place]], score))))

    base, asked = sound(vectors).checkpoint(), sound(queries).checkpoint()
    shards, blocks = -(-base.count() // SHARD) or 1, -(-asked.count() // QUERY_BLOCK) or 1
    deal = lambda rows, name, parts: rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(parts)))
    everywhere = lambda rows, name, parts: rows.withColumn(name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    answers = (everywhere(deal(base, "shard", shards), "block", blocks).groupBy("shard", "block")
               .cogroup(everywhere(deal(asked, "block", blocks), "shard", shards).groupBy("shard", "block"))
               .applyInPandas(answer, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
