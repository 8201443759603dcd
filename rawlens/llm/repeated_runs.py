"""Find stretches of text in which the same words come round again and again.

A run is a stretch of words with a smallest period q that is at least twice as long
as q and that no neighbouring word extends. All runs of a text are found:

1. Short periods are scanned directly: words are compared with those p places on.
2. Longer periods are searched by scale, each reaching to twice the one before. A
   hash stands for the words of a window a quarter as long as the scale's least
   period. Where a window's hash is the minimum of its surroundings, its place is a
   minimizer. Inside a run minimizers repeat at the period's distance, so
   equal ones at a fitting distance are seeds, which are extended word by word.
3. A window inside a run of a far shorter period is never a minimizer, as very many
   windows would equal it. What this hides can only lie where two such runs of one
   period meet, and is worked out from their ends.

Texts are searched together, many in one array, so the cost for each word is small
whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Words that a run has at least.
LEAST = 12
#: Periods below this one are scanned directly. A quarter of it is a whole run, which step 3 relies on.
SCANNED = 4 * LEAST
#: Words that are searched together; a longer text is searched alone.
TOGETHER = 1 << 19
NEVER = np.iinfo(np.uint64).max


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of windows from the hashes of their two parts."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + right
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


def _joined(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
    """Hashes of windows that consist of one in ``left`` and, ``shift`` places on, one in ``right``."""
    n = min(len(left), len(right) - shift)
    return _mixed(left[:n], right[shift:shift + n])


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    n, reach = len(values) - width + 1, 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:n], values[width - reach:width - reach + n])


def _scan(words: np.ndarray, period: int) -> np.ndarray:
    """Rows ``start, end, period`` of all stretches with this period."""
    least = max(LEAST - period, period)
    same = np.flatnonzero(words[period:] == words[:-period])
    if len(same) < least or not (same[least - 1:] - same[:len(same) - least + 1] == least - 1).any():
        return np.empty((0, 3), np.int64)
    edge = np.flatnonzero(np.diff(same) != 1)
    start, end = same[np.r_[0, edge + 1]], same[np.r_[edge, len(same) - 1]] + 1
    long = end - start >= least
    return np.stack([start[long], end[long] + period, np.full(long.sum(), period)], axis=1)


def _seeds(hashes: np.ndarray, window: int, least: int) -> np.ndarray:
    """Rows ``period, place`` of equal minimizers at a distance from ``least`` to twice that."""
    low = _least_within(hashes, window + 1)
    places = np.flatnonzero((low < NEVER) & ((low == hashes[:len(low)]) | (low == hashes[window:window + len(low)])))
    around = _mixed(hashes[places], hashes[places + window])
    order = np.argsort(around, kind="stable")
    places, around = places[order], around[order]
    found, at, step = [np.empty((0, 2), np.int64)], np.arange(len(places)), 0
    while len(at):
        step += 1
        at = at[at + step < len(places)]
        distance = places[at + step] - places[at]
        near = (around[at + step] == around[at]) & (distance < 2 * least)
        at, distance = at[near], distance[near]
        fits = distance >= least
        found.append(np.stack([distance[fits], places[at[fits]]], axis=1))
    found = np.concatenate(found)
    return found[np.lexsort((found[:, 1], found[:, 0]))]


def _matching(words: np.ndarray, place: int, period: int) -> tuple[int, int]:
    """The stretch around ``place`` whose words equal those a period on. Closing marks end it, so no bounds are checked."""
    end, step = place, 32
    while True:
        differs = words[end + period:end + period + step]
        differs = differs != words[end:end + len(differs)]
        if differs.any():
            end += int(differs.argmax())
            break
        end, step = end + step, 2 * step
    start, step = place, 32
    while True:
        begin = max(start - step, 0)
        differs = (words[begin:start] != words[begin + period:start + period])[::-1]
        if differs.any():
            return start - int(differs.argmax()), end
        start, step = begin, 2 * step


def _extended(words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Rows ``start, end, period`` of the runs that seeds lie in."""
    found, done = [], (0, 0)
    for period, place in seeds.tolist():
        if (period, place) < done:
            continue  # in the stretch of the seed before
        start, end = _matching(words, place, period)
        done = (period, end)
        if end - start >= period:
            found.append((start, end + period, period))
    return np.array(found, np.int64).reshape(-1, 3)


def _where_runs_meet(words: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Runs that begin in one run and end in the next one of the same, far shorter period."""
    runs = runs[runs[:, 1] - runs[:, 0] >= 12 * runs[:, 2]]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    meet = (runs[:-1, 2] == runs[1:, 2]) & (runs[1:, 0] <= runs[:-1, 1]) & (runs[1:, 0] > runs[:-1, 0])
    found = [np.empty((0, 3), np.int64)]
    for i in np.flatnonzero(meet).tolist():
        (start, end, short), (begin, stop, _) = runs[i].tolist(), runs[i + 1].tolist()
        block, lap = words[begin:begin + short].tobytes(), words[start:start + 2 * short].tobytes()
        at = lap.find(block)
        while at >= 0 and at % words.itemsize:
            at = lap.find(block, at + 1)
        if at < 0:
            continue  # the same period, but other words
        period = np.arange(begin - start - at // words.itemsize + short, 0, -short)
        first, last = np.maximum(start, begin - period), np.minimum(end, stop - period)
        whole = last - first >= np.maximum(period, LEAST - period)
        period, first, last = period[whole], first[whole], last[whole]
        closed = (words[first - 1] != words[first - 1 + period]) & (words[last] != words[last + period])
        found.append(np.stack([first, last + period, period], axis=1)[closed])
    return np.concatenate(found)


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rows ``start, end, period`` of all runs in texts, by start, then period.

    ``words`` holds numbers that stand for words, text after text, the longest first.
    A number found nowhere else precedes each text and closes the last. ``lengths``
    has their numbers of words.
    """
    def reach(least: int) -> int:
        """Where the texts end that have at least so many words."""
        count = np.searchsorted(-lengths, -least, side="right")
        return int(lengths[:count].sum() + count + 1) if count else 0

    found = [_scan(words[:reach(max(LEAST, 2 * p))], p) for p in range(1, SCANNED) if reach(max(LEAST, 2 * p))]
    runs = np.concatenate([np.empty((0, 3), np.int64), *found])
    least, window, hashes = SCANNED, LEAST, None
    while end := reach(2 * least):
        if hashes is None:
            one = _mixed(words[:end].astype(np.uint64), np.uint64(1))
            two = _joined(one, one, 1)
            four = _joined(two, two, 2)
            hashes = _joined(_joined(four, four, 4), four, 8)
        else:
            hashes = _joined(hashes[:end], hashes[:end], window // 2)
        hashes = hashes[:end - window + 1]
        inside = runs[(3 * runs[:, 2] <= window) & (runs[:, 1] - runs[:, 0] >= window) & (runs[:, 1] < end)]
        depth = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(depth, inside[:, 0], 1)
        np.add.at(depth, inside[:, 1] - window + 1, -1)
        open_ones = np.where(np.cumsum(depth[:-1]) > 0, NEVER, hashes)
        runs = np.concatenate([runs, _extended(words, _seeds(open_ones, window, least))])
        least, window = 2 * least, 2 * window
    runs = np.concatenate([runs, _where_runs_meet(words, runs)])
    # A multiple of a run's period gives the same stretch again.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][:len(runs)]
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(texts: list[list[bytes]]) -> list[tuple[list[tuple[int, int, int]], str]]:
    """Runs as ``start, length, period`` and the text without their repeats, for the words of each text."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    starts = np.cumsum(np.r_[1, lengths + 1])
    numbers: dict[bytes, int] = {}
    words = np.empty(starts[-1], np.int32)
    words[starts - 1] = -1 - np.arange(len(starts))
    for i, start in zip(order, starts.tolist()):
        words[start:start + len(texts[i])] = [numbers.setdefault(word, len(numbers)) for word in texts[i]]
    runs = find_runs(words, lengths)
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
    out: list = [None] * len(texts)
    for n, i in enumerate(order):
        own, kept = runs[bounds[n]:bounds[n + 1]], texts[i]
        if len(own):
            own = own - [starts[n], starts[n], 0]
            depth = np.zeros(len(kept) + 1, np.int64)
            np.add.at(depth, own[:, 0] + own[:, 2], 1)
            np.add.at(depth, own[:, 1], -1)
            kept = [kept[j] for j in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
        out[i] = [(s, e - s, p) for s, e, p in own.tolist()], b" ".join(kept).decode()
    return out


def _collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        begin, waiting, size = 0, [], 0
        for end, text in enumerate(batch["text"], 1):
            waiting.append((text or "").encode().split())
            size += len(waiting[-1])
            if size >= TOGETHER or end == len(batch):
                runs, collapsed = zip(*_search(waiting))
                yield pd.DataFrame({"id": batch["id"].iloc[begin:end].to_numpy(), "runs": runs, "collapsed": collapsed,
                                    "n_words": [len(words) for words in waiting]})
                begin, waiting, size = end, [], 0


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``runs``, ``collapsed`` and ``n_words`` of every document.

    ``runs`` lists each run's ``start`` (number of its first word, from 0), ``length`` and
    ``period`` in words, by start, then period. ``collapsed`` has the words that remain once
    every run is cut to its first period, joined by one space. Words are separated by ASCII
    white space. A NULL text counts as empty: no runs, an empty result. Repeated rows come
    back as often; no table is shuffled.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shape = (f"id {texts.schema['id'].dataType.simpleString()}, runs array<struct<start:long,length:long,period:long>>, "
             "collapsed string, n_words long")
    return texts.mapInPandas(_collapse, shape).withColumnRenamed("id", id_col)
