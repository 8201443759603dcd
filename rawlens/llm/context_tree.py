"""Score texts with a context tree over bytes.

A text is a sequence of lower-case UTF-8 bytes and one end mark. Every byte is
eight binary decisions, and each decision has its own tree of contexts: the bytes
before it, up to ``DEPTH`` of them. Each context holds a Krichevsky-Trofimov
estimate. Context-tree weighting mixes the estimates of all depths by how well
each would have coded the training text.

Counting runs over all training text. A context is kept if it occurs at least
``LEAST_COUNT`` times, so the tree grows with the corpus and stays a partitioned table.
The rarer contexts below a kept one count together as one more branch of it, and are
scored by the longest context that is kept.

The tree follows from the counts of its longest contexts, which take far less room.
So these are what is stored and dealt out, and each task grows the branch that it needs.
To score texts, their distinct codes of byte and context meet that branch, and the
scores of codes return to groups of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from rawlens.session import fresh_dir

DEPTH = 5
LEAST_COUNT = 2
END = b"\xff"  # never part of UTF-8
#: Bytes of text that a task handles at once.
PIECE = 3 << 20
#: Bytes of text whose codes are gathered together before they meet the tree.
GROUP = 8 << 20
#: Contexts up to this length go to every task; there are at most 257 of them. Longer ones are dealt by their last ``DEALT`` bytes.
SHARED, DEALT = 1, 2
#: Rows of the tree that a task looks codes up in, on average.
PART = 1 << 20
#: Scores travel in steps of this part of 1, about 1e-12.
UNIT = float(1 << 40)


def _stored(rows: DataFrame) -> DataFrame:
    """Store rows below the shared folder; Parquet takes a fraction of a checkpoint's space."""
    path = fresh_dir(rows.sparkSession, "contexts")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _pieces(texts: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (texts, codes of byte and context, where each text starts).

    A long text is a run of its own, so that its length alone bounds a task's memory.
    """
    waiting, size = [], 0

    def codes() -> tuple[int, np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(END * DEPTH + t + END for t in waiting), np.uint8)
        starts = np.cumsum([0, *(len(t) + DEPTH + 1 for t in waiting[:-1])])
        code = np.zeros(len(data) - DEPTH, np.int64)
        for back in range(DEPTH, -1, -1):
            code = (code << 8) | data[DEPTH - back:len(data) - back]
        real = np.ones(len(code), bool)
        for pad in range(DEPTH):
            real[starts[1:] - DEPTH + pad] = False
        return len(waiting), code[real], starts - np.arange(len(starts)) * DEPTH

    for text in texts:
        waiting.append((text or "").encode().lower())
        size += len(waiting[-1])
        if size >= PIECE:
            yield codes()
            waiting, size = [], 0
    if waiting:
        yield codes()


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each byte follows each context of full length. Shorter contexts are sums of these."""
    for batch in batches:
        for _, codes, _ in _pieces(batch["text"]):
            places, codes = pd.factorize(codes)
            yield pd.DataFrame({"code": codes, "n": np.bincount(places)})


def count_contexts(texts: DataFrame) -> DataFrame:
    """Train on ``texts(text)``: ``code, n`` for every context of full length and the byte after it.

    NULL texts count as empty ones. This small table holds all that the tree is made of.
    """
    return _stored(texts.select("text").mapInPandas(_count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")))


def _task(code, tasks: int):
    """The task that has all contexts with the same last ``DEALT`` bytes; for columns and for arrays, of codes or keys."""
    return (code % 256 ** (DEALT + 1) - code % 256) * 2654435761 % 1000003 % tasks


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, started seven steps higher where it is exact to 1e-12."""
    high, below = x + 7, x
    for i in range(1, 7):
        below = below * (x + i)
    return ((high - 0.5) * np.log(high) - high + 0.5 * np.log(2 * np.pi) + 1 / (12 * high) - 1 / (360 * high ** 3)
            + 1 / (1260 * high ** 5) - np.log(below))


def _estimated(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][:len(values)])


def _nodes(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys of the binary nodes of every kept context, and their zeros and ones. Codes are sorted."""
    starts = _starts(codes >> 8)
    kept = np.repeat(np.add.reduceat(n, starts) >= LEAST_COUNT, np.diff([*starts, len(codes)])) if len(codes) else np.zeros(0, bool)
    codes, n = codes[kept], n[kept]
    found = []
    for i in range(8 if len(codes) else 0):
        keys = _keys(codes >> 8, ((codes & 255) >> (8 - i)) + (1 << i))
        starts = _starts(keys)
        ones = np.add.reduceat(n * (codes >> (7 - i) & 1), starts)
        found.append((keys[starts], np.add.reduceat(n, starts) - ones, ones))
    keys, zeros, ones = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    order = np.argsort(keys, kind="stable")
    return keys[order], zeros[order], ones[order]


def _weigh(codes: np.ndarray, n: np.ndarray, depths: range, below: pd.DataFrame | None = None) -> tuple[dict[int, tuple], pd.DataFrame]:
    """Weigh contexts from long to short: ``keys, zeros, ones, stop`` of each depth, and what the next shorter one needs.

    ``stop`` is the share of a node's own estimate in its mixture with those of longer contexts.
    """
    levels = {}
    for depth in depths:
        codes = codes & ((1 << 8 * (depth + 1)) - 1)
        order = np.argsort(codes, kind="stable")
        codes, n = codes[order], n[order]
        starts = _starts(codes)
        codes, n = codes[starts], np.add.reduceat(n, starts) if len(n) else n
        keys, zeros, ones = _nodes(codes, n)
        weighted, stop = _estimated(zeros, ones), np.ones(len(keys))
        if below is not None:
            at = np.searchsorted(keys, below["key"])  # a context is kept wherever a longer one is
            branches = [np.bincount(at, below[c], len(keys)) for c in ("zeros", "ones", "weighted")]
            own, split = weighted, branches[2] + _estimated(zeros - branches[0], ones - branches[1])
            weighted = np.logaddexp(own, split) - np.log(2)
            stop = 1 / (1 + np.exp(np.minimum(split - own, 700)))
        levels[depth] = keys, zeros, ones, stop
        shorter = _keys((keys >> 8) & ((1 << 8 * max(depth - 1, 0)) - 1), keys & 255)
        below = pd.DataFrame({"key": shorter, "zeros": zeros, "ones": ones, "weighted": weighted})
    return levels, below


def _mix(levels: dict[int, tuple], above: tuple | None = None) -> tuple[dict[int, tuple[np.ndarray, np.ndarray]], tuple | None]:
    """``keys, p`` of each depth, from short contexts to long ones, and what the next longer ones need."""
    out = {}
    for depth in sorted(levels):
        keys, zeros, ones, stop = levels[depth]
        mixed, left = np.zeros(len(keys)), np.ones(len(keys))
        if above is not None:
            at = np.searchsorted(above[0], _keys((keys >> 8) & ((1 << 8 * (depth - 1)) - 1), keys & 255))
            mixed, left = above[1][at], above[2][at]
        own = (ones + 0.5) / (zeros + ones + 1)
        out[depth] = keys, mixed + left * own
        above = keys, mixed + left * stop * own, left * (1 - stop)
    return out, above


def _top(counts: DataFrame, tasks: int) -> tuple[dict[int, tuple[np.ndarray, np.ndarray]], tuple]:
    """The mixed levels of contexts up to ``SHARED`` bytes. They take in the weights of all longer ones, which tasks sum up."""
    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        codes, n = rows["code"].to_numpy(), rows["n"].to_numpy()
        _, below = _weigh(codes, n, range(DEPTH, SHARED, -1))
        short = pd.DataFrame({"key": codes & ((1 << 8 * (SHARED + 1)) - 1), "zeros": n}).groupby("key", as_index=False).sum()
        return pd.concat([below.groupby("key", as_index=False).sum().assign(branch=True), short.assign(ones=0, weighted=0.0, branch=False)])

    rows = (counts.groupBy(_task(F.col("code"), tasks).alias("task")).applyInPandas(
        summed, "key long, zeros long, ones long, weighted double, branch boolean")
        .groupBy("branch", "key").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "weighted")]).toPandas())
    branch = rows["branch"].to_numpy(bool)
    codes = rows[~branch]
    levels, _ = _weigh(codes["key"].to_numpy(np.int64), codes["zeros"].to_numpy(np.int64), range(SHARED, -1, -1), rows[branch])
    return _mix(levels)


def _table(levels: dict[int, tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    return pd.concat([pd.DataFrame({"depth": np.int32(depth), "key": keys, "p": p}) for depth, (keys, p) in levels.items()])


def fit_context_tree(texts: DataFrame) -> DataFrame:
    """Train on ``texts(text)``: ``depth, key, p`` for every kept context and binary node.

    ``key`` packs context and node as in :func:`_keys`; ``p`` is the mixed
    probability of a 1 there. NULL texts count as empty ones. Without any texts
    there are no rows. To score texts once, :func:`count_contexts` is enough and far smaller.
    """
    counts = count_contexts(texts)
    tasks = _tasks(counts)
    top, above = _top(counts, tasks)

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        levels, _ = _weigh(rows["code"].to_numpy(), rows["n"].to_numpy(), range(DEPTH, SHARED, -1))
        return _table(_mix(levels, above)[0])

    shape = "depth int, key long, p double"
    deep = counts.groupBy(_task(F.col("code"), tasks).alias("task")).applyInPandas(grow, shape)
    return _stored(deep.unionByName(texts.sparkSession.createDataFrame(_table(top), shape)))


def _tasks(tree: DataFrame) -> int:
    """How many tasks share a tree or its counts. Each code stands for about eight rows of the tree."""
    return tree.count() * (1 if "p" in tree.columns else 8) // PART + 1


def _keys(context, node):
    """One number for context and node; for columns and for arrays."""
    return context * 256 + node


def _log_probability(codes: np.ndarray, tree: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Base-10 logarithm of each byte's probability in its context."""
    byte, context = codes & 255, codes >> 8
    out, reach = np.zeros(len(codes)), np.full(len(codes), DEPTH)
    for i in range(8):
        node, bit = (byte >> (8 - i)) + (1 << i), (byte >> (7 - i)) & 1
        one = np.full(len(codes), 0.5)
        for depth in range(DEPTH, -1, -1):
            keys, p = tree[depth]
            here = np.flatnonzero(reach == depth)
            wanted = _keys(context[here] & ((1 << 8 * depth) - 1), node[here])
            at = np.searchsorted(keys, wanted)
            found = keys[at] == wanted
            one[here[found]] = p[at[found]]
            reach[here[~found]] -= 1  # a node not seen in a context has no nodes below it there
        out += np.log10(np.where(bit, one, 1 - one))
    return out


def _closed(levels: dict[int, tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted keys and probabilities of each depth, closed by a last key, so that a search always ends at one."""
    return [(np.append(keys, np.iinfo(np.int64).max), np.append(p, 0.5)) for _, (keys, p) in sorted(levels.items())]


def _levels(table: pd.DataFrame, depths: range) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    table = table.sort_values("key")
    return {d: (rows["key"].to_numpy(), rows["p"].to_numpy()) for d in depths for rows in [table[table["depth"] == d]]}


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers with the first bytes of all, then the second ones, and so on, which compresses better."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def _score_codes(texts: DataFrame, tree: DataFrame) -> DataFrame:
    """``part, codes, scores`` for the distinct codes of each part of ``texts(part, id, text)``, in several rows.

    Codes are packed as differences of sorted ones, scores as whole numbers of ``1 / UNIT`` below 0.
    """
    tasks, counted = _tasks(tree), "n" in tree.columns
    if counted:
        top, above = _top(tree, tasks)
    else:
        top, above = _levels(tree.where(F.col("depth") <= SHARED).toPandas(), range(SHARED + 1)), None
        tree = tree.where(F.col("depth") > SHARED)
    shared = texts.sparkSession.sparkContext.broadcast((top, above))

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        codes = np.unique(np.concatenate([pd.unique(code) for _, code, _ in _pieces(rows["text"])]))
        task = _task(codes, tasks)
        codes = codes[np.argsort(task, kind="stable")]
        own, sizes = np.unique(task, return_counts=True)
        return pd.DataFrame({"part": rows["part"].iloc[0], "task": own, "codes": [
            _packed(np.diff(own, prepend=0)) for own in np.split(codes, np.cumsum(sizes)[:-1])]})

    def look_up(wanted: pd.DataFrame, branch: pd.DataFrame) -> pd.DataFrame:
        if not len(wanted):
            return pd.DataFrame({"part": [], "codes": [], "scores": []})
        top, above = shared.value
        deep = range(DEPTH, SHARED, -1)
        levels = (_mix(_weigh(branch["code"].to_numpy(np.int64), branch["n"].to_numpy(np.int64), deep)[0], above)[0] if counted
                  else _levels(branch, deep))
        lists = [np.cumsum(_unpacked(codes)) for codes in wanted["codes"]]
        codes, places = np.unique(np.concatenate(lists), return_inverse=True)
        scores = np.rint(_log_probability(codes, _closed(top | levels)) * -UNIT).astype(np.int64)[places]
        return pd.DataFrame({"part": wanted["part"], "codes": wanted["codes"],
                             "scores": [_packed(own) for own in np.split(scores, np.cumsum([*map(len, lists)])[:-1])]})

    code = F.col("code" if counted else "key")
    return (texts.groupBy("part").applyInPandas(gather, "part long, task long, codes binary").groupBy("task")
            .cogroup(tree.withColumn("task", _task(code, tasks)).groupBy("task"))
            .applyInPandas(look_up, "part long, codes binary, scores binary"))


def score_texts(docs: DataFrame, tree: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_bytes`` (with the end mark), ``score`` and ``bits_per_byte`` of every text.

    ``tree`` comes from :func:`fit_context_tree`, or from :func:`count_contexts`; then each
    task grows the branch that it needs. ``score`` is the base-10 logarithm of the text's
    probability. A NULL text is scored as an empty one. An untrained tree gives every bit one half.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Both uses have the same columns, so that Spark deals the texts out once.
    texts = texts.select(F.pmod(F.xxhash64("id", "text"), F.lit(size // GROUP + 1)).alias("part"), "id", "text")

    def score(rows: pd.DataFrame, scored: pd.DataFrame) -> pd.DataFrame:
        known = np.concatenate([np.cumsum(_unpacked(codes)) for codes in scored["codes"]])
        order = np.argsort(known)
        known, scores = known[order], np.concatenate([_unpacked(scores) for scores in scored["scores"]])[order] / -UNIT
        done, out = 0, []
        for n, code, starts in _pieces(rows["text"]):
            places, codes = pd.factorize(code)
            own = np.add.reduceat(scores[np.searchsorted(known, codes)][places], starts)
            length = np.diff([*starts, len(code)])
            out.append(pd.DataFrame({"id": rows["id"].iloc[done:done + n].to_numpy(), "n_bytes": length, "score": own,
                                     "bits_per_byte": -own / np.log10(2) / length}))
            done += n
        return pd.concat(out)

    shape = f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, score double, bits_per_byte double"
    return (texts.groupBy("part").cogroup(_score_codes(texts, tree).groupBy("part")).applyInPandas(score, shape)
            .withColumnRenamed("id", id_col))
