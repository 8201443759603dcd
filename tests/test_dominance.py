"""Exact dominance counts against a direct count over all pairs."""

import datetime
import random

import pytest

from rawlens.operators.dominance import dominated_counts, global_rank
from pyspark.sql import functions as F


def _brute(rows):
    return {i: sum(1 for j, x2, y2 in rows if x2 > x and y2 < y) for i, x, y in rows}


@pytest.mark.parametrize("window_rows", [1 << 17, 4])
def test_counts_match_all_pairs(spark, window_rows):
    rng = random.Random(7)
    # Made-up values with many ties in both columns, including a value shared by a third of the rows.
    rows = []
    for i in range(300):
        x = 5 if i % 3 == 0 else rng.randint(0, 40)
        rows.append((i, x, rng.randint(0, 40)))
    df = spark.createDataFrame(rows, "id bigint, x bigint, y bigint")
    got = {r["id"]: r["n"] for r in dominated_counts(df, "id", "x", "y", window_rows).collect()}
    assert got == _brute(rows)


def test_single_and_empty(spark):
    one = spark.createDataFrame([(1, 1, 1)], "id bigint, x bigint, y bigint")
    assert [tuple(r) for r in dominated_counts(one, "id", "x", "y").collect()] == [(1, 0)]
    none = spark.createDataFrame([], "id bigint, x bigint, y bigint")
    assert dominated_counts(none, "id", "x", "y").count() == 0


def test_timestamps(spark):
    t = datetime.datetime(2026, 1, 1)
    rows = [(1, t, t + datetime.timedelta(days=9)), (2, t + datetime.timedelta(days=1), t + datetime.timedelta(days=2)),
            (3, t + datetime.timedelta(days=1), t + datetime.timedelta(days=3)), (4, t, t + datetime.timedelta(hours=1))]
    df = spark.createDataFrame(rows, "id bigint, e timestamp, r timestamp")
    got = {r["id"]: r["n"] for r in dominated_counts(df, "id", "e", "r").collect()}
    assert got == {1: 2, 2: 0, 3: 0, 4: 0}


def test_global_rank_is_dense(spark):
    df = spark.range(1000).withColumn("k", (F.col("id") * 7919) % 1000)
    ranks = sorted(r["_rank"] for r in global_rank(df, [F.col("k")]).collect())
    assert ranks == list(range(1000))
