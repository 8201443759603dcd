"""Encode text into the pieces of a SentencePiece BPE model, with seeded merge-dropout.

Characters are merged by an agenda of candidate merges, best score first, leftmost
first among equals. With a dropout rate each candidate that comes up is skipped if
a hash of seed, text and place says so. A word is thus split in different ways across
a corpus, and seeds give different segmentations of one text, but a seed always gives
the same one. Whatever is skipped, joining the
pieces gives the text back. At rate 0 the result is the model's own.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Collection, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, functions as F

#: Stands for a space in pieces.
MARK = "▁"
#: Merges never leave a chunk, as no piece holds a line end, a space that is not at its
#: start, or a letter before anything else. A chunk is spaces, other signs, then letters.
#: Superscripts and the like count as word characters in patterns, but not as letters here.
LETTER, OTHER = r"[^\W\d_²³¹¼½¾]", r"[\W\d_²³¹¼½¾]"
CHUNK = re.compile(rf" *(?:(?![ \n{MARK}]){OTHER})*{LETTER}+| *(?:(?![ \n{MARK}]){OTHER})+| +|[\n{MARK}]")
ACROSS = re.compile(rf"\n|[^{MARK}]{MARK}|{LETTER}{OTHER}")
#: Segmentations a task remembers; it starts over when it holds so many.
REMEMBERED = 600_000
#: Characters of text that are encoded together.
TOGETHER = 1 << 21
#: Characters up to which a chunk counts as short. Fewer candidates than twice that come up in it.
SHORT = 24


class Vocabulary(NamedTuple):
    """The pieces that text can consist of, their ranks in merging, and the ids of single bytes."""

    ids: dict[str, int]
    ranks: dict[str, float]
    bytes: list[int]
    spelled: list[bytes]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a BPE model with byte fallback from a file that the calling process can open."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids, ranks, single, spelled = {}, {}, [-1] * 256, [b""] * len(model)
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                single[value], spelled[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                if ACROSS.search(piece):
                    raise ValueError(f"piece {piece!r} spans words")
                ids[piece], ranks[piece], spelled[i] = i, -model.get_score(i), piece.replace(MARK, " ").encode()
        if -1 in single:
            raise ValueError("the model has no byte fallback")
        return cls(ids, ranks, single, spelled)


def _gaps(key: int | np.ndarray, places: np.ndarray, rate: float) -> np.ndarray:
    """How many candidates are merged before the next is skipped, drawn from ``key`` for every place by splitmix64."""
    draw = places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(key, np.uint64)
    draw = (draw ^ draw >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    draw = (draw ^ draw >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    draw ^= draw >> np.uint64(31)
    with np.errstate(divide="ignore"):  # at rate 1 every gap is 0
        return np.minimum(np.log(((draw >> np.uint64(11)) + 0.5) / 2 ** 53) / np.log1p(-rate), 2 ** 40).astype(np.int64)


def _merge(parts: list[str | None], ranks: dict[str, float], skips: Collection[int]) -> tuple[list[str], int]:
    """Merge one chunk with a heap and linked places, in n log n steps.

    ``skips`` has the numbers of the candidates to skip, in the order in which they come
    up. Returns the parts and how many candidates came up.
    """
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    agenda = [(ranks[a + b], i, a + b) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks]
    heapq.heapify(agenda)
    tried = 0
    while agenda:
        _, left, merged = heapq.heappop(agenda)
        right = after[left]
        if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != merged:
            continue  # a merge next to it came first
        tried += 1
        if tried - 1 in skips:
            continue
        parts[left], parts[right] = merged, None
        after[left] = after[right]
        if after[left] < len(parts):
            before[after[left]] = left
            if (wider := merged + parts[after[left]]) in ranks:
                heapq.heappush(agenda, (ranks[wider], left, wider))
        if before[left] >= 0 and (wider := parts[before[left]] + merged) in ranks:
            heapq.heappush(agenda, (ranks[wider], before[left], wider))
    return [part for part in parts if part is not None], tried


def segment(chunk: str, vocabulary: Vocabulary, skips: Collection[int] = ()) -> tuple[int, bytes]:
    """How many candidates came up in a chunk, and its piece ids as 32-bit numbers."""
    if chunk == MARK:  # the mark itself, as its bytes: as a piece it would read as a space
        return 0, np.array([vocabulary.bytes[b] for b in MARK.encode()], np.int32).tobytes()
    parts, tried = _merge(list(chunk.replace(" ", MARK)), vocabulary.ranks, skips)
    out: list[int] = []
    for part in parts:
        if part in vocabulary.ids:
            out.append(vocabulary.ids[part])
        else:
            out += [vocabulary.bytes[b] for b in part.encode()]
    return tried, np.array(out, np.int32).tobytes()


class Segmentations:
    """The segmentations of short chunks met so far, numbered, and which one follows from which by a further skip.

    ``after[s, i]`` is what segmentation ``s`` becomes if candidate ``i`` is skipped as well, or -1 if not known yet. So
    chunks are looked up all at once. New segmentations are worked out together: each
    step takes the next candidate of all of them.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        ids, ranks = vocabulary.ids, vocabulary.ranks
        merges = sorted((ids[piece[:i]] << 32 | ids[piece[i:]], ranks[piece], ids[piece]) for piece in ids
                        for i in range(1, len(piece)) if piece[:i] in ids and piece[i:] in ids)
        keys, ranked, merged = zip(*merges, (2 ** 63 - 1, np.inf, -1))
        self.keys, self.ranks, self.merged = np.array(keys, np.int64), np.array(ranked, np.float32), np.array(merged, np.int32)
        self.letters = np.full(0x110000, -1, np.int32)
        for piece, number in ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = number
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.chunks: list[str] = []
        self.skips: list[int] = []  # as bits
        self.length, self.tried, self.start, self.size = (np.empty(1024, np.int64) for _ in range(4))
        self.after, self.pieces, self.used = np.empty((1024, 2 * SHORT), np.int32), np.empty(8192, np.int32), 0

    def keep(self, chunks: list[str], skips: list[int], tried: np.ndarray, sizes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Number new segmentations, whose piece ids follow each other in ``pieces``."""
        first, end = len(self.chunks), len(self.chunks) + len(chunks)
        self.chunks += chunks
        self.skips += skips
        for name, rows in (("length", end), ("tried", end), ("start", end), ("size", end), ("after", end), ("pieces", self.used + len(pieces))):
            held = getattr(self, name)
            if rows > len(held):  # at least twice the room, so that growing stays cheap
                setattr(self, name, np.concatenate([held, np.empty((max(rows - len(held), len(held)), *held.shape[1:]), held.dtype)]))
        self.tried[first:end], self.size[first:end], self.after[first:end] = tried, sizes, -1
        self.length[first:end] = np.fromiter(map(len, chunks), np.int64, len(chunks))
        self.start[first:end] = self.used + np.cumsum(sizes) - sizes
        self.pieces[self.used:self.used + len(pieces)] = pieces
        self.used += len(pieces)
        return np.arange(first, end)

    def work_out(self, chunks: list[str], skips: list[int]) -> np.ndarray:
        """Segment chunks, the candidates set in ``skips`` left out, and return their numbers."""
        lengths, numbers, done = np.fromiter(map(len, chunks), np.int64, len(chunks)), np.empty(len(chunks), np.int64), 0
        for width in (SHORT // 4, SHORT // 3, SHORT // 2, SHORT):
            rows = np.flatnonzero((lengths > done) & ((lengths <= width) | (width == SHORT))).tolist()
            if rows:
                numbers[rows] = self.work_out_within([chunks[i] for i in rows], [skips[i] for i in rows], width)
            done = width
        return numbers

    def work_out_within(self, chunks: list[str], skips: list[int], width: int) -> np.ndarray:
        """The same in arrays of ``width`` letters a chunk. Longer ones go one by one, as do those with unknown letters or the mark itself."""
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        codes = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)
        marks = codes[np.cumsum(lengths) - lengths] == ord(MARK)
        codes = np.where(codes == ord(" "), ord(MARK), codes)
        inside = np.arange(width) < np.minimum(lengths, width)[:, None]
        parts = np.full(inside.shape, -1, np.int32)
        places = (np.cumsum(lengths) - lengths)[:, None] + np.arange(width)
        parts[inside] = self.letters[codes[places[inside]]]
        alone = np.flatnonzero((lengths > width) | ((parts < 0) & inside).any(axis=1) | marks)
        sizes, tried = lengths.copy(), np.zeros(len(chunks), np.int64)
        parts[alone], sizes[alone] = -1, 0
        agenda = np.full((len(chunks), width - 1), np.inf, np.float32)
        pairs = parts[:, 1:] >= 0
        agenda[pairs] = self.rank(parts[:, :-1][pairs], parts[:, 1:][pairs])
        active, bits = np.arange(len(chunks)), np.array(skips, np.int64)
        row_parts, column = parts.copy(), np.arange(width)
        while len(active):
            best = agenda.argmin(axis=1)
            row = np.arange(len(active))
            more = agenda[row, best] < np.inf
            if not more.all():
                parts[active[~more]] = row_parts[~more]
                active, agenda, row_parts, best, row = active[more], agenda[more], row_parts[more], best[more], row[:more.sum()]
            skipped = bits[active] >> tried[active] & 1 == 1
            tried[active] += 1
            agenda[row[skipped], best[skipped]] = np.inf
            row, best = row[~skipped], best[~skipped]
            old = row_parts[row]
            whole = self.merged[np.searchsorted(self.keys, old[np.arange(len(row)), best].astype(np.int64) << 32 | old[np.arange(len(row)), best + 1])]
            shifted = np.minimum(column + (column > best[:, None]), width - 1)
            moved = np.take_along_axis(old, shifted, axis=1)
            moved[:, -1], moved[np.arange(len(row)), best] = -1, whole
            ahead = np.take_along_axis(agenda[row], np.minimum(shifted[:, :-1], width - 2), axis=1)
            ahead[:, -1] = np.inf
            for side in (best - 1, best):
                fits = np.flatnonzero((side >= 0) & (side < width - 1))
                ahead[fits, side[fits]] = self.rank(moved[fits, side[fits]], moved[fits, side[fits] + 1])
            row_parts[row], agenda[row] = moved, ahead
            sizes[active[row]] -= 1
        pieces = parts[parts >= 0]
        if len(alone):
            lists = np.split(pieces, np.cumsum(sizes)[:-1])
            for i in alone.tolist():
                left_out = [n for n in range(2 * SHORT) if skips[i] >> n & 1]
                tried[i], ids = segment(chunks[i], self.vocabulary, left_out)
                lists[i] = np.frombuffer(ids, np.int32)
                sizes[i] = len(lists[i])
            pieces = np.concatenate(lists)
        return self.keep(chunks, skips, tried, sizes, pieces)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the merges of neighbours; infinite where there is none."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, wanted)
        return np.where((left >= 0) & (right >= 0) & (self.keys[at] == wanted), self.ranks[at], np.float32(np.inf))

    def number(self, chunks: list[str]) -> np.ndarray:
        """The numbers of chunks without any skips."""
        new = list(set(chunks).difference(self.numbers))
        if new:
            self.numbers.update(zip(new, self.work_out(new, [0] * len(new)).tolist()))
        return np.fromiter(map(self.numbers.__getitem__, chunks), np.int64, len(chunks))

    def skip(self, numbers: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """What segmentations become if one more candidate is skipped in each."""
        new = np.unique((numbers * 2 * SHORT + candidates)[self.after[numbers, candidates] < 0])
        if len(new):
            old, candidate = np.divmod(new, 2 * SHORT)
            pairs = list(zip(old.tolist(), candidate.tolist()))
            self.after[old, candidate] = -1
            worked_out = self.work_out([self.chunks[i] for i, _ in pairs], [self.skips[i] | 1 << n for i, n in pairs])
            self.after[old, candidate] = worked_out
        return self.after[numbers, candidates].astype(np.int64)


def encode_texts(texts: list[str], known: Segmentations, rate: float = 0.0, seed: int = 0) -> list[np.ndarray]:
    """Piece ids of each text. ``known`` keeps segmentations for later texts.

    Which candidates are skipped is drawn anew for every chunk of every text, from a hash of
    seed and text and the chunk's place.
    """
    if len(known.chunks) >= REMEMBERED:
        known.clear()
    split = [CHUNK.findall(" " + text) if text else [] for text in texts]
    chunks = list(chain.from_iterable(split))
    counts = np.array([len(own) for own in split], np.int64)
    numbers = known.number(chunks)
    if rate and chunks:
        keys = np.repeat(np.array([xxhash.xxh3_64_intdigest(text.encode(), seed) for text in texts], np.uint64), counts)
        places = np.arange(len(chunks)) - np.repeat(np.cumsum(counts) - counts, counts)
        skip = _gaps(keys, places, rate)
        left = np.flatnonzero(skip < known.tried[numbers])
        long = known.length[numbers[left]] > SHORT
        for i, at in zip(left[long].tolist(), skip[left[long]].tolist()):  # seldom the same again, and skipped in many places
            further = np.cumsum(_gaps(keys[i] ^ np.uint64(places[i] + 1), np.arange(3 * len(chunks[i])), rate) + 1) - 1
            ids = np.frombuffer(segment(chunks[i], known.vocabulary, {at, *(further + at + 1).tolist()})[1], np.int32)
            numbers[i] = known.keep([chunks[i]], [0], np.zeros(1, np.int64), np.array([len(ids)]), ids)[0]
        left, turn = left[~long], 0
        skip = skip[left]
        while len(left):
            turn += 1
            numbers[left] = known.skip(numbers[left], skip)
            skip = skip + 1 + _gaps(keys[left], places[left] + (turn << 40), rate)
            more = skip < known.tried[numbers[left]]
            left, skip = left[more], skip[more]
    sizes = known.size[numbers]
    ends = np.cumsum(sizes)
    pieces = known.pieces[np.arange(sizes.sum()) + np.repeat(known.start[numbers] - ends + sizes, sizes)]
    return np.split(pieces, np.r_[0, ends][np.cumsum(counts)[:-1]]) if texts else []


def encode(text: str, vocabulary: Vocabulary, rate: float = 0.0, seed: int = 0) -> np.ndarray:
    """Piece ids of one text."""
    return encode_texts([text], Segmentations(vocabulary), rate, seed)[0]


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text that the pieces spell."""
    return b"".join(map(vocabulary.spelled.__getitem__, ids.tolist()))[1:].decode()


def encode_documents(docs: DataFrame, model_path: str, rate: float = 0.1, seed: int = 0, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The id, ``pieces`` (array of piece ids) and ``lossless`` of every document.

    ``lossless`` says that decoding the pieces gave the text again. A NULL text has
    NULL in both, an empty text no pieces. Repeated rows come back as often. The
    model file is read where the job is started; tasks get its pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(Vocabulary.load(model_path)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(*shared.value)
        known = Segmentations(vocabulary)
        for batch in batches:
            size = batch["text"].str.len().fillna(0).cumsum() // TOGETHER
            for _, part in batch.groupby(size.to_numpy()):
                texts = [text or "" for text in part["text"]]
                pieces = encode_texts(texts, known, rate, seed)
                fine = [decode(ids, vocabulary) == text for text, ids in zip(texts, pieces)]
                given = part["text"].notna().tolist()
                yield pd.DataFrame({"id": part["id"], "pieces": [ids if there else None for ids, there in zip(pieces, given)],
                                    "lossless": [ok if there else None for ok, there in zip(fine, given)]})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shape = f"id {texts.schema['id'].dataType.simpleString()}, pieces array<int>, lossless boolean"
    return texts.mapInPandas(run, shape).withColumnRenamed("id", id_col)
