"""Score texts by word frequencies alone, the yardstick for better language models."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import compress, repeat
from math import log10

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from rawlens.session import shared_dir

#: Words with at least this share of all tokens are sent to every task. There are at most 2**20 of them.
FREQUENT = 2.0 ** -20
#: Closes every text and counts as a token. White space, so no word equals it.
END = b"\n"
SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Bytes of a text that are split into words at once.
RUN = 1 << 20
#: Rows or distinct words that a task gathers before it passes them on.
GATHERED = 200_000


def _token_counts(text: str | None, counts: Counter) -> None:
    """Add the tokens of a text to ``counts``. Only A to Z are lower-cased."""
    data, start = (text or "").encode().lower(), 0
    while start < len(data):
        space = SPACE.search(data, start + RUN)
        end = space.start() if space else len(data)
        counts.update(data[start:end].split())
        start = end
    counts[END] += 1


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = Counter()
    for batch in batches:
        for text in batch["text"]:
            _token_counts(text, counts)
            if len(counts) >= GATHERED:
                yield pd.DataFrame({"token": list(counts), "c": list(counts.values())})
                counts.clear()
    yield pd.DataFrame({"token": list(counts), "c": list(counts.values())})


def frequency_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score`` for ``docs(id, text)``.

    A token seen c times among the N training tokens (V distinct) scores
    log10((c + 0.5) / (N + 0.5 (V + 1))). Frequent words get their score where the
    text is read; only the others are joined with their counts. Rows that share an
    id should be copies of one text, and give one row.
    """
    shared_dir(docs.sparkSession)
    counts = training.select("text").mapInPandas(_count, "token binary, c long").groupBy("token").agg(F.sum("c").alias("c")).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    norm = total + 0.5 * (distinct + 1)
    often = counts.where(F.col("c") >= total * FREQUENT).toPandas()
    frequent = docs.sparkSession.sparkContext.broadcast({bytes(t): log10((c + 0.5) / norm) for t, c in zip(often["token"], often["c"])})

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each text with the score of its frequent words, and one for each other word in it."""
        known = frequent.value
        rows = {"id": [], "token": [], "n": [], "known": []}
        for batch in batches:
            for name, text in zip(batch["id"], batch["text"]):
                tokens = Counter()
                _token_counts(text, tokens)
                times = np.fromiter(tokens.values(), np.int64, len(tokens))
                scores = np.fromiter(map(known.get, tokens, repeat(np.nan)), float, len(tokens))
                other = np.isnan(scores)
                # No word begins with white space, so the last row joins with nothing, and each text goes its own way.
                rows["token"] += [*compress(tokens, other), f" {name}".encode()]
                rows["n"] += [*times[other].tolist(), int(times[~other].sum())]
                rows["id"] += [name] * (len(rows["n"]) - len(rows["id"]))
                rows["known"] += [None] * (len(rows["n"]) - len(rows["known"]) - 1) + [float((scores * times)[~other].sum())]
                if len(rows["n"]) >= GATHERED:
                    yield pd.DataFrame(rows, dtype=object)
                    rows = {column: [] for column in rows}
        yield pd.DataFrame(rows, dtype=object)

    found = docs.select("id", "text").mapInPandas(look_up, f"id {docs.schema['id'].dataType.simpleString()}, token binary, n long, known double")
    rare = counts.where(F.col("c") < total * FREQUENT)
    score = F.log10((F.coalesce("c", F.lit(0)) + 0.5) / norm)
    whole = F.col("known").isNotNull()
    copies = F.count("known")
    return found.join(rare, "token", "left").groupBy("id").agg(
        (F.sum("n") / copies).cast("long").alias("n_tokens"),
        (F.sum(F.when(whole | F.col("c").isNotNull(), F.col("n")).otherwise(0)) / copies).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.sum(F.coalesce("known", F.col("n") * score)) / copies).alias("base_score"))
