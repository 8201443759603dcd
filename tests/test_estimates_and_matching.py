"""Estimates checked against exact counts; matching checked against brute force."""

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rawlens.operators import imputation, similarity
from rawlens.plans import bronze_jobs as J
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _rows(base):
    df = brute.read(base, "title_bronze")
    return [tuple(None if brute.is_nan(v) else v for v in t) for t in df.itertuples(index=False)]


def test_distinct_estimates(spark, base):
    rows = _rows(base)
    got = {r[0]: r[1] for r in J.approx_distinct_counts(spark, base).collect()}
    for i, c in enumerate(brute.BRONZE):
        exact = len({r[i] for r in rows if r[i] is not None})
        if exact < 100:
            assert got[c] == exact, c
        else:
            assert abs(got[c] - exact) <= 0.05 * exact, c


def test_top_values(spark, base):
    rows = _rows(base)
    n = len(rows)
    got = {(r[0], r[1]): r[2] for r in J.approx_top_values(spark, base).collect()}
    for c in J.TOP_VALUE_COLUMNS:
        i = brute.BRONZE.index(c)
        freq = Counter(r[i] for r in rows if r[i] is not None)
        for v, f in freq.items():
            if f >= 0.01 * n:
                assert (c, v) in got
            if f < 0.005 * n:
                assert (c, v) not in got
            if (c, v) in got:
                assert abs(got[(c, v)] - f) <= 0.001 * n


def test_quantiles(spark, base):
    years = sorted(r[7] for r in _rows(base) if r[7] is not None)
    m = len(years)
    for q, v in J.approx_release_year_quantiles(spark, base).collect():
        positions = [i + 1 for i, y in enumerate(years) if y == v]
        assert positions, v
        assert any(abs(p - q * m) <= 0.01 * m + 1 for p in positions)


def test_duplicate_estimate(spark, base):
    rows = _rows(base)
    exact = len(rows) - len(set(rows))
    got = J.approx_duplicate_rows(spark, base).collect()[0]
    assert got["row_count"] == len(rows)
    assert 0 <= got["duplicate_estimate"] and abs(got["duplicate_estimate"] - exact) <= 0.001 * len(rows)


def _shingles(text):
    words = [w for w in re.split(r"\s+", text.lower()) if w]
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) >= 3 else set()


def _brute_pairs(rows, threshold=0.8):
    by_key = defaultdict(list)
    for r in rows:
        if r[0] is not None and r[11] is not None:
            sh = _shingles(r[11])
            if sh:
                by_key[r[0]].append(frozenset(sh))
    index = defaultdict(set)
    for k, sets in by_key.items():
        for s in sets:
            for g in s:
                index[g].add(k)
    best = {}
    for k, sets in by_key.items():
        partners = set().union(*(index[g] for s in sets for g in s)) - {k}
        for o in partners:
            if k < o:
                sim = max(len(a & b) / len(a | b) for a in sets for b in by_key[o])
                if sim >= threshold:
                    best[(k, o)] = sim
    return best


def test_near_duplicates(spark, sf001):
    want = _brute_pairs(_rows(sf001))
    got = {(r[0], r[1]): r[2] for r in J.near_duplicate_descriptions(spark, sf001).collect()}
    assert set(got) <= set(want)
    assert len(got) >= 0.9 * len(want)
    for k, v in got.items():
        assert v == pytest.approx(want[k])


def test_near_duplicates_small(spark):
    # Made-up synopses: one exact copy under a new id, one light edit, one unrelated text.
    base_text = "a young chef moves to the coast and opens a small restaurant by the old harbour"
    rows = [("s1", base_text), ("s2", base_text), ("s3", base_text + " again"), ("s4", "completely different words here"),
            ("s5", "two words"), (None, base_text), ("s6", None)]
    df = spark.createDataFrame(rows, "show_id string, description string")
    got = {(r[0], r[1]): round(r[2], 4) for r in similarity.near_duplicate_pairs(df).collect()}
    assert got == {("s1", "s2"): 1.0, ("s1", "s3"): round(14 / 15, 4), ("s2", "s3"): round(14 / 15, 4)}


def test_half_alike_texts_are_no_candidates(spark):
    # Made-up synopses: 200 that share half their words, each with a light edit, all in one bucket.
    frame = [f"w{i}" for i in range(15)]
    texts = [(i, kind, [*frame, *(f"x{i}y{j}" for j in range(15)), *["end"] * kind]) for i in range(200) for kind in (0, 1)]
    rows = spark.createDataFrame(texts, "_t1 long, _t2 long, w array<string>").select("_t1", "_t2", similarity.word_shingles(F.col("w")).alias("s"))
    banded = similarity.minhash_signatures(rows, ["_t1", "_t2"], "s", 1).withColumn("buckets", F.array(F.lit(1)))
    found = {tuple(r) for r in similarity.candidate_pairs(banded, 0.8).collect()}
    assert {(i, 0, i, 1) for i in range(200)} <= found and len(found) < 300


def _brute_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        if r[0] is None or r[2] is None or r[1] is None or r[7] is None:
            continue
        key = ("K", r[2].strip(" ").lower(), r[1].strip(" ").lower(), r[7])
        a, b = find(r[0]), find(key)
        if a != b:
            parent[max(a, b, key=str)] = min(a, b, key=str)
    groups = defaultdict(set)
    for x in list(parent):
        if not isinstance(x, tuple):
            groups[find(x)].add(x)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_title_clusters(spark, base):
    want = _brute_clusters(_rows(base))
    got = {r[0]: (r[1], r[2]) for r in J.title_duplicate_clusters(spark, base).collect()}
    assert got == want


def test_title_clusters_chain(spark):
    # Made-up rows: s1-s2 share one title, s2-s3 another, so all three form one cluster.
    rows = [("s1", "Movie", "Alpha", 2000), ("s2", "movie", " alpha", 2000), ("s2", "Movie", "Beta", 2001),
            ("s3", "Movie", "BETA ", 2001), ("s4", "Movie", "Gamma", 2002), ("s5", None, "Gamma", 2002)]
    df = spark.createDataFrame(rows, "show_id string, type string, title string, release_year bigint")
    got = sorted(tuple(r) for r in similarity.title_clusters(df).collect())
    assert got == [("s1", "s1", 3), ("s2", "s1", 3), ("s3", "s1", 3)]


def test_rating_model_is_no_worse_than_majority_on_held_out_rows(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    bronze = spark.read.parquet(f"{base}/title_bronze.parquet")
    codes = spark.read.parquet(f"{base}/rating_codes.parquet")
    feats = imputation.rating_features(bronze, codes).where(F.col("standard_rating").isNotNull())
    held = F.abs(F.xxhash64("show_id")) % 5 == 0
    train, test = feats.where(~held), feats.where(held)
    model, labels = imputation.fit_rating_model(train)
    scored = imputation.predict_ratings(model, labels, test, keep=["standard_rating"])
    total = scored.count()
    accuracy = scored.where(F.col("predicted_rating") == F.col("standard_rating")).count() / total
    top = train.groupBy("standard_rating").count().orderBy(F.desc("count")).first()["standard_rating"]
    majority = test.where(F.col("standard_rating") == top).count() / test.count()
    assert total == test.count()
    assert accuracy >= majority - 0.01


def test_title_clusters_long_chain(spark):
    # Made-up rows: s000 .. s059 linked in a chain, each sharing one title with the next.
    rows = []
    for i in range(60):
        rows.append((f"s{i:03d}", "Movie", f"T{i}", 2000))
        rows.append((f"s{i:03d}", "Movie", f"T{i + 1}", 2000))
    df = spark.createDataFrame(rows, "show_id string, type string, title string, release_year bigint")
    got = {r[0]: (r[1], r[2]) for r in similarity.title_clusters(df).collect()}
    assert got == {f"s{i:03d}": ("s000", 60) for i in range(60)}


def test_title_clusters_broadcast_nothing(spark, capsys):
    # Made-up rows: two ids with one title. Even joins this small stay off the driver.
    df = spark.createDataFrame([("s1", "Movie", "Alpha", 2000), ("s2", "Movie", "Alpha", 2000)],
                               "show_id string, type string, title string, release_year bigint")
    similarity.title_clusters(df).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
