"""SentencePiece BPE encoding and decoding in NumPy rounds.

No piece reaches over the start of a word, so a text's ids are those of its
words, and only words not seen before are worked out. All new words of a batch
lie in one flat array of symbols. In each round every word merges the pair of
neighbours whose piece ranks first, leftmost occurrences before others, and
the array is compacted; words without a pair left drop out.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Words remembered by a task, and characters of text worked on at a time.
MEMORY, BLOCK = 200_000, 1 << 19
LONG = 2000
# Odd, so that trying one shift after another reaches every place.
STRIDE = 40_503
_NONE = np.iinfo(np.int32).max


class Vocabulary:
    """Pieces of a SentencePiece BPE model with byte fallback, as lookup arrays."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = n = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.byte_ids = np.zeros(256, np.int64)
        shown = [b"" for _ in range(n)]
        for i in range(n):
            if model.is_byte(i):
                value = int(pieces[i][3:5], 16)
                self.byte_ids[value], shown[i] = i, bytes([value])
            elif model.is_unknown(i):
                shown[i] = model.decode([i]).encode()
        for i in plain:
            shown[i] = pieces[i].replace(SPACE, " ").encode()
        self.shown_size = np.array([len(x) for x in shown])
        self.shown_start = np.cumsum(self.shown_size) - self.shown_size
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        # A character without a piece is a symbol past the vocabulary, which merges with nothing.
        self.symbols = np.arange(n, n + 0x110000, dtype=np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        scores = np.array([model.get_score(i) for i in range(n)])
        rank = np.unique(-scores, return_inverse=True)[1]
        self._place_pairs(np.array([(self.ids[p[:k]], self.ids[p[k:]], rank[i], i) for p, i in self.ids.items()
                                    for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids], np.int32))
        joined = {c for p in self.ids if len(p) > 1 for c in p}
        alone = "" if "\n" in joined else "\n"
        self.words = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + f"|{alone}" * bool(alone)).findall

    def _place_pairs(self, pairs: np.ndarray) -> None:
        """Lay the sparse table of (left, right) pairs into one short array.

        The row of each left symbol is shifted to where all its entries find
        free places, largest rows first; a place remembers whose row it is in.
        """
        self.mask = (1 << int(4 * max(len(pairs), self.size)).bit_length()) - 1
        self.shift = np.zeros(self.size + 1, np.int32)
        self.owner = np.full(self.mask + 1, -1, np.int32)
        self.ranks, self.merged = np.full(self.mask + 1, _NONE, np.int32), np.zeros(self.mask + 1, np.int32)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        rows = np.split(pairs, np.flatnonzero(np.diff(pairs[:, 0])) + 1)
        shift = 0
        for row in sorted(rows, key=len, reverse=True):
            while (self.owner[at := (row[:, 1] + shift) & self.mask] >= 0).any():
                shift = (shift + STRIDE) & self.mask
            self.shift[row[0, 0]], self.owner[at] = shift, row[0, 0]
            self.ranks[at], self.merged[at] = row[:, 2], row[:, 3]

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the pieces that pairs of symbols form; the rank is ``_NONE`` where there is none."""
        at = (self.shift[np.minimum(left, self.size)] + np.minimum(right, self.size)) & self.mask
        return np.where(self.owner[at] == left, self.ranks[at], _NONE), self.merged[at]

    @cached_property
    def pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Rank and id of the piece that each pair forms, for very long words."""
        at = np.flatnonzero(self.owner >= 0)
        left = self.owner[at]
        right = (at - self.shift[left]) & self.mask
        return dict(zip(zip(left.tolist(), right.tolist()), zip(self.ranks[at].tolist(), self.merged[at].tolist())))


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


def _mergeable(v: Vocabulary, symbols: np.ndarray, word: np.ndarray, rank: np.ndarray, merged: np.ndarray,
               best: np.ndarray) -> np.ndarray:
    """Places whose pair merges in this round: as many as a strict left-to-right order would take in a row.

    Of overlapping pairs every other one counts. If a merge forms a new pair
    that ranks before those still waiting, the places to its right wait for
    the next round.
    """
    wanted = rank == best
    place = np.arange(len(wanted))
    begins = wanted & ~np.r_[False, wanted[:-1]]
    chosen = np.flatnonzero(wanted & ((place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0))
    outside = np.int32(v.size)
    before = np.where(chosen > 0, symbols[chosen - 1], outside)
    touching = np.r_[False, chosen[1:] - chosen[:-1] == 2]
    before[touching] = merged[chosen[:-1]][touching[1:]]
    before[(chosen > 0) & (word[chosen - 1] != word[chosen])] = outside
    following = np.minimum(chosen + 2, len(symbols) - 1)
    after = np.where((chosen + 2 < len(symbols)) & (word[following] == word[chosen]), symbols[following], outside)
    new = merged[chosen]
    stops = np.minimum(v.look_up(before, new)[0], v.look_up(new, after)[0]) <= rank[chosen]
    last = np.full(word[-1] + 1, len(symbols))
    last[word[chosen[stops]][::-1]] = chosen[stops][::-1]
    return chosen[chosen <= last[word[chosen]]]


def encode_words(v: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in one flat array, and the number of each word's ids."""
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    long = [i for i, w in enumerate(words) if len(w) > LONG]
    if long:
        ids, short = encode_words(v, [w for w in words if len(w) <= LONG])
        places = np.r_[0, np.cumsum(short)][[i - turn for turn, i in enumerate(long)]]
        found = [np.array(_encode_long(v, words[i]), np.int32) for i in long]
        pieces = [x for part, more in zip(np.split(ids, places), [*found, ids[:0]]) for x in (part, more)]
        return np.concatenate(pieces), np.insert(short, [i - turn for turn, i in enumerate(long)], [len(f) for f in found])
    symbols = v.symbols[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
    word = np.repeat(np.arange(len(words), dtype=np.int32), np.fromiter(map(len, words), np.int32, len(words)))
    rank, merged = v.look_up(symbols, np.r_[symbols[1:], symbols[:1]])
    rank[-1] = _NONE
    rank[:-1][word[1:] != word[:-1]] = _NONE
    done = []
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(word)]))
        live = best < _NONE
        done.append((word[~live], symbols[~live]))
        symbols, word, rank, merged, best = (x[live] for x in (symbols, word, rank, merged, best))
        if not len(symbols):
            break
        places = _mergeable(v, symbols, word, rank, merged, best)
        symbols[places] = merged[places]
        stay = np.ones(len(symbols), bool)
        stay[places + 1] = False
        places -= np.arange(len(places))
        symbols, word, rank, merged = (x[stay] for x in (symbols, word, rank, merged))
        # Only the pairs on either side of a merge are new.
        touched = np.zeros(len(symbols), bool)
        touched[places] = touched[np.maximum(places - 1, 0)] = True
        new = np.flatnonzero(touched)
        following = np.minimum(new + 1, len(symbols) - 1)
        rank[new], merged[new] = v.look_up(symbols[new], symbols[following])
        rank[new[(following == new) | (word[following] != word[new])]] = _NONE
    word, symbols = (np.concatenate(x) for x in zip(*done)) if done else (word, symbols)
    order = np.argsort(word, kind="stable")
    word, symbols = word[order], symbols[order]
    strange = np.flatnonzero(symbols >= v.size)
    if len(strange):
        parts = [chr(c - v.size).encode() for c in symbols[strange].tolist()]
        sizes = np.ones(len(symbols), np.int64)
        sizes[strange] = [len(p) for p in parts]
        is_byte = np.repeat(symbols >= v.size, sizes)
        symbols, word = np.repeat(symbols, sizes), np.repeat(word, sizes)
        symbols[is_byte] = v.byte_ids[np.frombuffer(b"".join(parts), np.uint8)]
    return symbols.astype(np.int32), np.bincount(word, minlength=len(words))


def _encode_long(v: Vocabulary, word: str) -> list[int]:
    """Ids of one very long word, by a queue of its pairs; rounds over it would each gain little."""
    symbols = [v.ids.get(c, -1) for c in word]
    left, right = list(range(-1, len(word) - 1)), [*range(1, len(word)), -1]
    queue = [(*v.pair[a, b], i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (a, b) in v.pair]
    queue = [(rank, i, a, b, new) for rank, new, i, a, b in queue]
    heapify(queue)
    while queue:
        _, i, a, b, new = heappop(queue)
        j = right[i]
        if symbols[i] != a or j < 0 or symbols[j] != b:
            continue
        symbols[i], symbols[j], right[i] = new, None, right[j]
        if right[j] >= 0:
            left[right[j]] = i
        for x, y in ((left[i], i), (i, right[i])):
            if x >= 0 and y >= 0 and (found := v.pair.get((symbols[x], symbols[y]))):
                heappush(queue, (found[0], x, symbols[x], symbols[y], found[1]))
    return [i for c, s in zip(word, symbols) if s is not None
            for i in ([s] if s >= 0 else v.byte_ids[list(c.encode())].tolist())]


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of every range, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Encoder:
    """Encodes texts and remembers the ids of the words it has met, up to about ``MEMORY`` words."""

    def __init__(self, v: Vocabulary):
        self.v = v
        self._forget()

    def _forget(self) -> None:
        self.number = _Numbers()
        self.flat, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one flat array, and the number of each text's ids."""
        if len(self.number) > MEMORY:
            self._forget()
        known, number, lists = len(self.number), self.number, []
        for text in texts:
            found = self.v.words(SPACE + text.replace(" ", SPACE)) if text else []
            lists.append(np.fromiter(map(number.__getitem__, found), np.int64, len(found)))
        if len(number) > known:
            flat, sizes = encode_words(self.v, list(islice(number, known, None)))
            self.flat, self.sizes = np.concatenate([self.flat, flat]), np.concatenate([self.sizes, sizes])
        words = np.concatenate(lists)
        starts = np.cumsum(self.sizes) - self.sizes
        sizes = self.sizes[words]
        ends = np.r_[0, np.cumsum(sizes)][np.cumsum([0, *map(len, lists)])]
        return self.flat[_ranges(starts[words], sizes)], np.diff(ends)


@lru_cache(maxsize=1)
def encoder(model_file: str) -> Encoder:
    """The encoder that the tasks of one Python worker share."""
    return Encoder(vocabulary(model_file))


def _blocks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Runs of texts of about ``BLOCK`` characters together; a null text is empty."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(text or "")
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _encoded(texts: pa.Array, encode_texts: Callable) -> Iterator[pa.ListArray]:
    """The ids of all texts, a block at a time, so that a task holds few of them at once."""
    for block in _blocks(text.as_py() for text in texts):
        ids, sizes = encode_texts(block)
        yield pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(ids))


def _decoded(id_lists: pa.ListArray, v: Vocabulary) -> pa.Array:
    texts = []
    for row in id_lists:
        ids = row.values.to_numpy() if row.is_valid and len(row.values) else np.zeros(0, np.int32)
        text = v.shown[_ranges(v.shown_start[ids], v.shown_size[ids])].tobytes().decode(errors="replace")
        texts.append(text[1:] if text[:1] == " " else text)
    return pa.array(texts, pa.string())


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids``, the piece ids of the whole ``text`` without begin and end ids.

    The ids are those of the SentencePiece library for a BPE model with byte
    fallback, identity normalization and a dummy prefix. Null and empty texts
    have no ids. ``model_file`` must be readable at the same path on every
    machine. An existing column ``ids`` is replaced.
    """
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield from _encoded(column, encoder(model_file).encode)

    return docs.withColumn("ids", F.arrow_udf(run, "array<int>")(F.col("text").cast("string")))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that the piece ids in ``ids`` stand for; null ids give an empty text."""
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield _decoded(column, vocabulary(model_file))

    return encoded.withColumn("decoded", F.arrow_udf(run, "string")("ids"))


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids`` and ``decoded`` as ``encode`` and ``decode`` do, in one pass of one Python worker a task."""
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for ids in _encoded(column, encoder(model_file).encode):
                yield pa.StructArray.from_arrays([ids, _decoded(ids, vocabulary(model_file))], ["ids", "decoded"])

    both = F.arrow_udf(run, "ids array<int>, decoded string")(F.col("text").cast("string"))
    return docs.withColumn("_pieces", both).withColumns(
        {"ids": F.col("_pieces.ids"), "decoded": F.col("_pieces.decoded")}).drop("_pieces")
