"""Find benchmark items in documents, also when they were paraphrased.

Passages of all documents form a TF-IDF matrix over the benchmark's words. One
pass over the corpus multiplies it, and its transpose, with a random matrix;
from that product the leading singular vectors follow (randomised SVD in
Nystrom form). In the latent space, with the strongest directions toned down, every document
window is compared with every item by cosine; long items are compared passage
by passage, since no window holds much of a whole one. A candidate counts as a leak if
the longest common subsequence of words covers most of the item, or half of it
together with the item's closing words, where its answer stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbasket.llm.words import keys, text_blocks, word_hashes

DIMENSIONS = 64
PASSAGE, STEP = 32, 16
LEAST_COSINE = 0.45
# A window that a leak runs through holds at least this share of the distinct words of the item, or of a long item's passage, by IDF.
LEAST_SHARE = 0.25
COVERED, COVERED_WITH_ANSWER, ANSWER_WORDS = 0.8, 0.5, 5
# Items, or passages of long items, compared in one pass over the documents; a larger benchmark takes several passes.
ITEMS_AT_ONCE = 5_000


@dataclass
class Items:
    """Benchmark items as word hashes, and the sorted distinct words of all of them."""

    ids: list
    words: list[np.ndarray]
    terms: np.ndarray

    def columns(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and term numbers of the words that belong to the benchmark."""
        low = np.uint64((1 << 20) - 1)
        seen = np.zeros(1 << 20, bool)
        seen[self.terms & low] = True
        place = np.flatnonzero(seen[hashes & low])
        term = np.minimum(np.searchsorted(self.terms, hashes[place]), len(self.terms) - 1)
        same = self.terms[term] == hashes[place]
        return place[same], term[same]


def read_items(benchmark: pd.DataFrame) -> Items:
    texts = benchmark["text"].fillna("").tolist()
    words = []
    for _, _, data, offsets in text_blocks(pa.array(texts, pa.string())):
        hashes, at, _, _ = word_hashes(data, offsets)
        words += [hashes[a:b] for a, b in zip(at, at[1:])]
    filled = [i for i, w in enumerate(words) if len(w)]
    return Items([benchmark["item_id"].iloc[i] for i in filled], [words[i] for i in filled],
                 np.unique(np.concatenate([np.zeros(0, np.uint64), *words])))


def _sums(rows: np.ndarray, chosen: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """For every group, the sum of ``rows[chosen]`` over its members."""
    return np.stack([np.bincount(group, column[chosen], groups) for column in np.ascontiguousarray(rows.T)], axis=1)


def latent_words(texts: DataFrame, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """For each benchmark word, its IDF times its leading singular directions, and its IDF.

    Every task returns one small matrix, words x dimensions; they are summed in
    slices before the sum, whose size depends on the benchmark alone, comes to
    the driver.
    """
    n = len(items.terms)
    random = np.random.default_rng(0).standard_normal((n, DIMENSIONS))
    slices = max(1, n // 1000)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n, DIMENSIONS + 2))
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                hashes, at, _, _ = word_hashes(data, offsets)
                place, term = items.columns(hashes)
                text = np.searchsorted(at, place, "right") - 1
                # Passages of a text are numbered on from those of the texts before it.
                first = np.cumsum(np.r_[0, -(-np.diff(at) // PASSAGE)])
                passage = first[text] + (place - at[text]) // PASSAGE
                projected = _sums(random, term, passage, first[-1])
                total[:, :DIMENSIONS] += _sums(projected, passage, term, n)
                total[:, DIMENSIONS] += np.bincount(np.unique(passage * n + term) % n, minlength=n)
                total[:, DIMENSIONS + 1] += first[-1]
        for i, part in enumerate(np.array_split(total, slices)):
            yield pa.RecordBatch.from_pydict({"slice": [i], "sums": [part.ravel()]})

    parts = texts.select("text").mapInArrow(sketch, "slice long, sums array<double>") \
        .groupBy("slice").applyInPandas(
            lambda p: pd.DataFrame({"slice": p["slice"][:1], "sums": [np.sum(np.stack(p["sums"].tolist()), axis=0)]}),
            "slice long, sums array<double>").collect()
    rows = [np.array(r["sums"]).reshape(-1, DIMENSIONS + 2) for r in sorted(parts, key=lambda r: r["slice"])]
    total = np.concatenate(rows) if rows else np.zeros((n, DIMENSIONS + 2))
    product, found, passages = total[:, :DIMENSIONS], total[:, DIMENSIONS], total[:, DIMENSIONS + 1]
    idf = np.log((passages + 1) / (found + 1))
    # With G = A'A and Y = G R, G is close to Y (R'Y)^-1 Y'; scaling by IDF goes through.
    values, vectors = np.linalg.eigh(random.T @ product)
    keep = values > values.max(initial=0) * 1e-9
    half = idf[:, None] * product @ (vectors[:, keep] / np.sqrt(values[keep]))
    left, sizes, _ = np.linalg.svd(half, full_matrices=False)
    keep = sizes > sizes.max(initial=0) * 1e-6
    return idf[:, None] * left[:, keep] * np.sqrt(sizes.max(initial=1) / sizes[keep]), idf


def _bits(words: np.ndarray) -> dict[int, int]:
    found: dict[int, int] = {}
    for i, w in enumerate(words.tolist()):
        found[w] = found.get(w, 0) | 1 << i
    return found


def common_subsequence(item: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``item`` maps words to the bits of their places."""
    rest = full = (1 << size) - 1
    for w in words:
        taken = rest & item.get(w, 0)
        rest = (rest + taken | rest - taken) & full
    return size - rest.bit_count()


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``(doc_id, item_id, cosine, covered)``.

    Reads ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of
    ``benchmark``. One row for each document and item, with the largest share
    of the item that one place of the document covers in order. Null and empty
    texts and items leak nothing, rows without a doc_id are left out, and rows
    that repeat a doc_id are one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    schema = "doc_id long, item_id long, cosine double, covered double"
    found = docs.sparkSession.createDataFrame([], schema)
    numbered = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")) \
        .where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    size = F.size(F.split("text", r"\s+"))
    parts = F.when(size > 2 * PASSAGE, F.ceil(size / PASSAGE)).otherwise(1)
    blocks = max(1, -(-(numbered.agg(F.sum(parts)).first()[0] or 0) // ITEMS_AT_ONCE))
    for block in range(blocks):
        items = read_items(numbered.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas())
        if items.ids:
            found = found.union(texts.mapInArrow(_search(items, *latent_words(texts, items)), schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("covered").alias("covered"))


def _shares_words(number: np.ndarray, middle: np.ndarray, item: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Whether the window around each place holds enough of the item's words to be worth a full comparison."""
    at = np.clip(middle[:, None] + np.arange(-PASSAGE // 2, PASSAGE // 2), 0, len(number) - 1)
    words = np.sort(number[at], axis=1)
    words[:, 1:][words[:, 1:] == words[:, :-1]] = weights.shape[1] - 1
    return weights[item[:, None], words].sum(axis=1) >= LEAST_SHARE


def _passages(words: np.ndarray) -> list[np.ndarray]:
    """An item as it is, or a long one cut into passages no longer than a window."""
    return np.array_split(words, -(-len(words) // PASSAGE)) if len(words) > 2 * PASSAGE else [words]


def _search(items: Items, vectors: np.ndarray, idf: np.ndarray):
    cut = [(i, passage) for i, w in enumerate(items.words) for passage in _passages(w)]
    item_of, own = [i for i, _ in cut], [items.columns(passage)[1] for _, passage in cut]
    targets = _unit(np.stack([vectors[t].sum(axis=0) for t in own])).T.astype(np.float32)

    # What share of an item's IDF each of its words has; the last column is for all other words.
    n_terms = len(items.terms)
    weights = np.zeros((len(own), n_terms + 1), np.float32)
    for row, t in zip(weights, own):
        row[t] = idf[t]
        row /= max(row.sum(), 1e-12)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = [_bits(w) for w in items.words]
        for batch in batches:
            rows = []
            for row, _, data, offsets in text_blocks(batch.column("text")):
                hashes, at, _, _ = word_hashes(data, offsets)
                place, term = items.columns(hashes)
                text = np.searchsorted(at, place, "right") - 1
                # Half passages are summed first; each window joins two neighbours.
                first = np.cumsum(np.r_[0, np.diff(at) // STEP + 2])
                half = first[text] + (place - at[text]) // STEP
                sums = _sums(vectors, term, half, first[-1])
                windows = _unit(sums[:-1] + sums[1:]).astype(np.float32)
                number = np.full(len(hashes) + 1, n_terms)
                number[place] = term
                for lo in range(0, len(windows), 1 << 14):
                    cosine = windows[lo:lo + (1 << 14)] @ targets
                    near = np.argwhere(cosine >= LEAST_COSINE)
                    doc = np.searchsorted(first, lo + near[:, 0], "right") - 1
                    middle = at[doc] + (lo + near[:, 0] - first[doc]) * STEP + PASSAGE // 2
                    for w, passage in near[_shares_words(number, middle, near[:, 1], weights)]:
                        i = item_of[passage]
                        doc = int(np.searchsorted(first, lo + w, "right")) - 1
                        size = len(items.words[i])
                        middle = at[doc] + (lo + w - first[doc]) * STEP + PASSAGE // 2
                        reach = size + PASSAGE // 2
                        near = hashes[max(at[doc], middle - reach):min(at[doc + 1], middle + reach)].tolist()
                        covered = common_subsequence(bits[i], size, near) / size
                        answer = items.words[i][-ANSWER_WORDS:]
                        if covered >= COVERED or covered >= COVERED_WITH_ANSWER and set(answer.tolist()) <= set(near):
                            rows.append((row + doc, items.ids[i], float(cosine[w, passage]), covered))
            where, ids, cosines, shares = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(where, pa.int64())), pa.array(ids, pa.int64()),
                 pa.array(cosines, pa.float64()), pa.array(shares, pa.float64())], ["doc_id", "item_id", "cosine", "covered"])

    return run
