"""Runs of repeated words, against a search that compares every word with every other. All texts are made up."""

import random

import pytest

from rawlens.llm.repeated_runs import collapse_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run, by start and period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start >= period and i - start + period >= 12:
                found.setdefault((start, i + period), period)
            i += 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda run: (run[0], run[2]))


def collapsed(words: list[str]) -> str:
    dropped = {i for start, length, period in all_runs(words) for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def repetitive_texts(seed: int) -> list[list[str]]:
    """Texts with runs of all kinds: of two words, nested, Fibonacci words, and short runs that meet inside long ones."""
    draw, texts = random.Random(seed), []
    for _ in range(12):
        texts.append(draw.choices("ab", k=draw.randrange(300)))
        block = draw.choices("abcdefgh", k=draw.randrange(40, 250))
        texts.append([*"xy", *block * draw.randrange(2, 5), *block[:draw.randrange(len(block))], *"zxz"])
        short = draw.choices("abc", k=draw.randrange(1, 4))
        texts.append([w for _ in range(6) for w in [*short * draw.randrange(20, 40), *short[:draw.randrange(len(short) + 1)]]])
        texts.append((short * draw.randrange(20, 80) + short[:1]) * draw.randrange(2, 5))
        nested = ["a"]
        while len(nested) < 400:
            nested = nested * draw.randrange(1, 4) + draw.choices("ab", k=draw.randrange(3))
        texts.append(nested[:900])
    shorter, fibonacci = "a", "ab"
    while len(fibonacci) < 600:
        shorter, fibonacci = fibonacci, fibonacci + shorter
    return [*texts, list(fibonacci)]


@pytest.mark.parametrize("seed", [1, 2])
def test_all_runs_are_found(spark, seed):
    texts = repetitive_texts(seed)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    rows = {row.doc_id: row for row in collapse_runs(docs).collect()}
    assert max(run.period for row in rows.values() for run in row.runs) > 200
    for i, words in enumerate(texts):
        assert [tuple(run) for run in rows[i].runs] == all_runs(words)
        assert rows[i].collapsed == collapsed(words)


def test_nulls_repeated_rows_and_other_columns(spark):
    long = " ".join(str(i % 3000) for i in range(9000))
    docs = spark.createDataFrame(
        [(1, "é\t" * 12, "x"), (1, "é\t" * 12, "x"), (None, None, "y"), (3, "", "z"), (4, "no break here", None), (5, long, "")],
        "id long, text string, runs string")
    rows = sorted(collapse_runs(docs, "id").collect(), key=lambda row: (row.id or 0, row.n_words))
    assert [(row.id, row.n_words, [tuple(run) for run in row.runs], row.collapsed) for row in rows[:-1]] == [
        (None, 0, [], ""), (1, 12, [(0, 12, 1)], "é"), (1, 12, [(0, 12, 1)], "é"), (3, 0, [], ""), (4, 3, [], "no break here")]
    assert [tuple(run) for run in rows[-1].runs] == [(0, 9000, 3000)]
    assert collapse_runs(docs.limit(0), "id").collect() == []
