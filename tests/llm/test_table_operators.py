"""Operators on whole tables, against brute-force answers. All rows are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from rawlens.llm import mixing, ngram_join, sharding, vantage_trees
from rawlens.llm.components import connected_components
from rawlens.llm.url_filter import filter_urls


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), rng.randint(0, 400)) for i in range(3000)] + [(1, "a", 9), (1, "a", 9)]
    sizes = spark.createDataFrame(rows, "id long, source string, size long")
    first, again = (sorted(map(tuple, mixing.choose_copies(sizes).collect()), key=str) for _ in range(2))
    assert first == again and len(first) == len(rows)
    total, by_source = sum(r[2] for r in rows), {}
    for _, source, size, source_size, target, copies in first:
        assert 0 <= copies <= 2
        known = by_source.setdefault(source, [0, source_size, target])
        known[0] += size * copies
    for taken, source_size, target in by_source.values():
        assert target <= 2 * source_size and abs(taken - target) <= 400
    assert abs(sum(x[2] for x in by_source.values()) - 1.5 * total) < 1
    assert mixing.choose_copies(sizes.limit(0)).count() == 0


def test_mix_of_small_sources_is_near_its_targets_and_takes_empty_documents_once(spark):
    rng = random.Random(5)
    rows = [(100 * s + i, f"s{s:02}", 6000 if i == 0 else rng.randint(1, 300)) for s in range(20) for i in range(40)]
    rows += [(10_000 + i, f"s{i % 20:02}", 0) for i in range(200)]
    taken, targets = {}, {}
    for r in mixing.choose_copies(spark.createDataFrame(rows, "id long, source string, size long")).collect():
        assert r.size or r.copies == int(r.target / r.source_size)
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        targets[r.source] = r.target
    assert all(abs(taken[s] - target) <= 0.02 * target for s, target in targets.items())


def test_mixed_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(i, f"w {i}", "a", i) for i in range(20)] + [(None, None, None, 1)], "doc_id long, text string, source string, size long")
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and 20 <= mixed.count() <= 42


def test_candidate_prefix_reaches_the_recall():
    length = ngram_join.prefix_length(12, 8, 0.8, 0.995)
    assert 1 - (1 - 0.8 ** length) ** 12 >= 0.995 > 1 - (1 - 0.8 ** (length + 1)) ** 12


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = [(i, f"text {i}") for i in range(4000)] + [(None, None), (7, "text 7")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.assign_shards(docs, sharding.standard_tree(40), sharding.standard_tree(41)).collect()
    assert len(got) == len(rows) and all(r.grown_shard in (r.shard, 40) for r in got)
    slots: dict = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values()) and len(slots) == 40


def test_url_rules_and_list(spark):
    pages = spark.createDataFrame([
        (1, "HTTP://WWW.Example.com/en/1"), (2, "http://a.example.com/en/1"), (3, "http://b.org/x/?q=1#f"), (4, "http://www.b.org:80/x"),
        (5, None), (6, "no address"), (7, "http://notexample.com/en/1")], "host int, url string")
    listed = spark.createDataFrame([("https://b.org/x",), (None,), ("https://b.org/x/",)], "url string")
    rules = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"))
    got = {r.page.host: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, listed, rules).collect()}
    assert got == {
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 2: ("a.example.com", "/en/1", "example.com/en/", "block"),
        3: ("b.org", "/x/", None, "block"), 4: ("www.b.org:80", "/x", None, "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("notexample.com", "/en/1", "com/", "allow")}


def test_nearest_vectors_are_exact_with_factor_one(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(900)]
    rows += [(900 + i, rows[0][1]) for i in range(8)] + [(990, None), (991, [0.0] * 6), (992, [float("nan")] * 6), (993, [None] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in vantage_trees.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    ids, unit = np.array([i for i, _ in rows[:908]]), np.array([v for _, v in rows[:908]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    assert set(got) == {i for i in ids.tolist() if i % 50 == 0}
    for query, found in got.items():
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        assert found == ids[np.lexsort((ids, -score))[:5]].tolist()
    assert vantage_trees.nearest_vectors(vectors.limit(0), vectors).count() == 0
