"""Score texts for toxicity with a linear classifier over character n-grams.

The features of a text are the n-grams of its lower-case characters, with one space
between words; each counts once. A feature is scaled by its naive Bayes log-count
ratio: how much commoner it is in toxic texts than in others.
Ratios that are small, or that chance explains as well, count as zero, which leaves few features of a text. A logistic regression then weighs what remains.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from rawlens.llm.text import unit_interval

#: Lengths of n-grams in characters.
SHORTEST, LONGEST = 3, 7
#: N-grams fall into this many buckets by their hash, whatever the size of a corpus.
BUCKETS = 1 << 18
#: How far from zero a ratio must lie to count, in standard errors and as such. The second bound keeps
#: features few in a large corpus, where the first one lets every small difference pass.
LEAST_ERRORS, LEAST_RATIO = 3, 0.7
#: Characters of a text that are hashed at once.
PIECE = 1 << 20
STEPS, SHRINKAGE = 40, 0.01


class Classifier(NamedTuple):
    """Log-count ratio and weight of each bucket, and the score of a text without features."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        found = features(text, self.ratios != 0)
        margin = (self.weights[found] * self.ratios[found]).sum() / np.sqrt(max(len(found), 1)) + self.intercept
        return float(1 / (1 + np.exp(-margin)))


def features(text: str | None, known: np.ndarray | None = None) -> np.ndarray:
    """The distinct buckets of a text's n-grams, only those marked in ``known`` if it is given."""
    codes = np.frombuffer(f" {' '.join((text or '').lower().split())} ".encode("utf-32-le"), np.uint32)
    found = []
    for start in range(0, len(codes), PIECE):
        piece = codes[start:start + PIECE + LONGEST - 1].astype(np.uint64) + np.uint64(1)
        hashes = piece
        for n in range(2, min(LONGEST, len(piece)) + 1):
            hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + piece[n - 1:]
            if n >= SHORTEST:
                mixed = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
                buckets = (mixed >> np.uint64(46)).astype(np.int32)  # the first 18 bits
                found.append(buckets if known is None else buckets[known[buckets]])
    found = np.concatenate([np.empty(0, np.int32), *found])
    if known is not None:
        return np.unique(found)
    last = np.empty(BUCKETS, np.int32)  # the last place of each bucket tells repeats apart without sorting
    last[found] = np.arange(len(found))
    return found[last[found] == np.arange(len(found))]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts of each label a bucket occurs; the bucket after the last counts the texts."""
    counts = np.zeros((2, BUCKETS + 1), np.int64)
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[int(toxic), features(text)] += 1
            counts[int(toxic), BUCKETS] += 1
    used = np.flatnonzero(counts.sum(axis=0))
    yield pd.DataFrame({"bucket": used, "clean": counts[0, used], "toxic": counts[1, used]})


def _log_count_ratios(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The ratio of each bucket, and the numbers of clean and of toxic texts."""
    rows = (labelled.mapInPandas(_count, "bucket long, clean long, toxic long").groupBy("bucket")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    counts = np.zeros((2, BUCKETS + 1))
    counts[:, rows["bucket"]] = rows[["clean", "toxic"]].to_numpy().T
    texts, counts = counts[:, -1], counts[:, :-1]
    clean, toxic = (counts + 1) / (texts[:, None] + 2)
    ratios = np.log(toxic / clean)
    ratios[np.abs(ratios) < np.maximum(LEAST_RATIO, LEAST_ERRORS * np.sqrt((1 / (counts + 1)).sum(axis=0)))] = 0
    return (ratios if texts.all() else np.zeros(BUCKETS)), texts


def _regress(found: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression, by accelerated gradient steps."""
    sizes = np.array([len(f) for f in found])
    row, bucket = np.repeat(np.arange(len(found)), sizes), np.concatenate(found)
    value = ratios[bucket] / np.sqrt(sizes)[row]
    margins = lambda w: np.bincount(row, value * w[bucket], minlength=len(found))
    gathered = lambda errors: np.bincount(bucket, value * errors[row], minlength=BUCKETS)
    steepest = np.abs(ratios)
    for _ in range(8):  # power iteration: the largest step that is safe follows from the steepest direction
        steepest = gathered(margins(steepest / max(np.linalg.norm(steepest), 1e-9)))
    steepness = np.linalg.norm(steepest) / 4 + SHRINKAGE
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    last = ahead = (np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    for step in range(STEPS):
        errors = 1 / (1 + np.exp(-margins(ahead[0]) - ahead[1])) - toxic
        now = (ahead[0] - (gathered(errors) + SHRINKAGE * ahead[0]) / steepness, ahead[1] - errors.sum() * 4 / max(len(toxic), 1))
        ahead = tuple(new + step / (step + 3) * (new - old) for new, old in zip(now, last))
        last = now
    return last


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = 40_000) -> DataFrame:
    """``id, text, toxic`` of the rows of ``docs(id, text)`` that ``labels(id, toxic)`` marks.

    Of more than ``most`` labelled ids about so many are drawn by a hash. That bounds what is sent to
    every task, so that texts stay where they are read. An id with both labels is toxic.
    """
    labels = labels.where("id IS NOT NULL AND toxic IS NOT NULL").groupBy("id").agg(F.max("toxic").alias("toxic"))
    drawn = labels.where(unit_interval(F.col("id")) < most / max(labels.count(), 1))
    return docs.select("id", "text").join(F.broadcast(drawn), "id")


def fit_classifier(labelled: DataFrame, fitted_texts: int = 5000) -> Classifier:
    """Learn from ``labelled(id, text, toxic)``, where ``toxic`` is 0 or 1.

    All rows count in the log-count ratios. The regression is fitted to about
    ``fitted_texts`` of them, drawn by a hash of id and text, whose features come to the
    driver. Rows without a label are ignored and a NULL text counts as empty. Where one
    of the labels is missing, every text gets the same score.
    """
    labelled = labelled.where("toxic IS NOT NULL").select("id", "text", "toxic")
    ratios, texts = _log_count_ratios(labelled)
    shared = labelled.sparkSession.sparkContext.broadcast(ratios != 0)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "found": [features(text, shared.value).tobytes() for text in batch["text"]]})

    drawn = labelled.where(unit_interval(F.col("id"), F.col("text")) < fitted_texts / max(texts.sum(), 1))
    sample = drawn.mapInPandas(find, "toxic double, found binary").toPandas()
    found = [np.empty(0, np.int32), *(np.frombuffer(f, np.int32) for f in sample["found"])][1:] or [np.empty(0, np.int32)]
    toxic = sample["toxic"].to_numpy() if len(sample) else np.zeros(1)
    return Classifier(ratios, *_regress(found, toxic, ratios))


def score_toxicity(docs: DataFrame, classifier: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score``, from 0 to 1, of every document.

    Whole texts count. A NULL text is scored as an empty one. Repeated rows come back as often.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(classifier))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Classifier(*shared.value)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": [known.score(text) for text in batch["text"]]})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(run, f"id {texts.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
