"""Representatives of near copies, against the pairs that a brute-force search finds."""

import os
import re
from itertools import combinations

import pytest
from rawlens.plans import bronze_jobs
from tests import brute


def shingles(text: str) -> frozenset:
    words = [w for w in re.split(r"\s+", text.lower()) if w]
    return frozenset(zip(words, words[1:], words[2:]))


def check_laws(rows, owned: dict[str, set[frozenset]]) -> None:
    """Each key stands with a similar representative, and few representatives are similar to each other."""
    likeness = lambda a, b: max(len(x & y) / len(x | y) for x in owned[a] for y in owned[b])
    chosen = {row[0]: row[1] for row in rows}
    assert len(chosen) == len(rows)
    for key, representative, similarity in rows:
        assert chosen[representative] == representative
        assert similarity >= 0.8 and abs(similarity - likeness(key, representative)) < 1e-9
    assert all(list(chosen.values()).count(r) > 1 for r in set(chosen.values()))
    # Only keys that share a shingle can be similar.
    holders: dict = {}
    for key, sets in owned.items():
        for shingle in set().union(*sets):
            holders.setdefault(shingle, set()).add(key)
    pairs = {pair for keys in holders.values() if len(keys) < 3000 for pair in combinations(sorted(keys), 2)}
    similar = [(a, b) for a, b in pairs if likeness(a, b) >= 0.8]
    both = [(a, b) for a, b in similar if chosen.get(a, a) == a and chosen.get(b, b) == b]
    assert not [pair for pair in both if owned[pair[0]] & owned[pair[1]]]
    assert len({key for pair in both for key in pair}) <= 0.1 * len({key for pair in similar for key in pair})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_of_the_catalogue(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    owned: dict[str, set[frozenset]] = {}
    for row in brute.read(base, "title_bronze").itertuples():
        if isinstance(row.show_id, str) and isinstance(row.description, str) and (found := shingles(row.description)):
            owned.setdefault(row.show_id, set()).add(found)
    rows = [tuple(row) for row in bronze_jobs.near_duplicate_groups(spark, base).collect()]
    assert rows
    check_laws(rows, owned)
