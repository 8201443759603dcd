"""Near-dependencies and unique column sets, against brute force over small tables."""

import os
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from rawlens.operators import dependencies
from rawlens.operators.dependencies import column_dependencies, unique_column_sets
from rawlens.plans import bronze_jobs
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rows_of(base: str) -> list[tuple]:
    return [tuple(None if brute.is_nan(v) else v for v in row) for row in brute.read(base, "title_bronze").itertuples(index=False)]


def violations(rows: list[tuple], a: int, b: int) -> int:
    together = defaultdict(Counter)
    for row in rows:
        together[row[a]][row[b]] += 1
    return sum(sum(c.values()) - max(c.values()) for c in together.values())


def keys_of(rows: list[tuple], names: list[str]) -> dict[str, tuple[int, int]]:
    """All minimal unique sets, smaller ones first."""
    rows, found = set(rows), []
    for size in range(len(names) + 1):
        for chosen in combinations(range(len(names)), size):
            if not any(set(k) <= set(chosen) for k in found) and len({tuple(row[i] for i in chosen) for row in rows}) == len(rows):
                found.append(chosen)
    return {", ".join(names[i] for i in k): (len(k), sum(any(row[i] is None for i in k) for row in rows)) for k in found}


def test_dependencies_of_the_catalogue(spark, base):
    rows = rows_of(base)
    found = {(r.determinant, r.dependent): (r.violations, r.holds) for r in bronze_jobs.column_dependencies(spark, base).collect()}
    expected = {(brute.BRONZE[a], brute.BRONZE[b]): violations(rows, a, b) for a, b in permutations(range(12), 2)}
    assert found == {pair: (n, n == 0) for pair, n in expected.items()}


def test_copies_double_the_violations_and_empty_tables_have_none(spark):
    table = spark.createDataFrame([("a", 1, None), ("a", 2, None), ("b", 2, "x"), (None, 2, "x"), (None, 3, "x")], "k string, `n.n` int, `cast` string")
    once, twice, none = ({(r[0], r[1]): r[2] for r in column_dependencies(t).collect()} for t in (table, table.union(table), table.limit(0)))
    assert once == {("k", "n.n"): 2, ("k", "cast"): 0, ("n.n", "k"): 2, ("n.n", "cast"): 1, ("cast", "k"): 1, ("cast", "n.n"): 2}
    assert twice == {pair: 2 * n for pair, n in once.items()} and set(none.values()) == {0} and len(none) == 6


def test_unique_sets_of_the_catalogue(spark, base):
    found = {r.column_names: (r.column_count, r.null_rows) for r in bronze_jobs.unique_column_sets(spark, base).collect()}
    assert found == keys_of(rows_of(base), brute.BRONZE)


@pytest.mark.parametrize("rows", [
    [], [(1, 1, None)], [(1, 1, 1), (1, 1, 1)], [(1, 2, 3), (1, 2, None), (2, 2, 3)],
    [(a, b, a ^ b) for a in range(4) for b in range(4)], [(1, 1, 2), (1, 2, 1), (2, 1, 1), (2, 2, 2)]])
def test_unique_sets_of_small_tables(spark, rows):
    found = {r.column_names: (r.column_count, r.null_rows) for r in unique_column_sets(spark.createDataFrame(rows, "a int, b int, c int")).collect()}
    assert found == keys_of(rows, ["a", "b", "c"])


def test_only_rows_that_share_an_id_are_grouped_for_keys_with_it(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dependencies, "fresh_dir", lambda _, purpose: str(tmp_path / purpose))
    rows = [(i, i % 7, i % 3) for i in range(1000)] + [(5, 0, 0), (6, 6, 1)]
    found = {r.column_names for r in unique_column_sets(spark.createDataFrame(rows, "id int, a int, b int")).collect()}
    assert found == set(keys_of(rows, ["id", "a", "b"]))
    assert spark.read.parquet(str(tmp_path / "unique-sets" / "sharing-0")).count() == 4
