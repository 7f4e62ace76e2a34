"""Passages that repeat across documents, and texts without the repeats.

Paragraphs, the lines of a text, are compared as wholes by the exact Jaccard
similarity of their shingles. A long paragraph may hold a pasted passage
anywhere, so texts are also cut by content: of every 31 neighbouring word
positions, the one whose five-word shingle has the smallest hash starts a
window of 20 words. Any run of 50 words therefore holds at least one window
that is the same in every document. From equal windows a passage is extended
word by word to where the texts part. Of each group of equal windows or similar
paragraphs the first document keeps its copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextbasket.llm.graph import stored
from nextbasket.llm.members import split_by_membership
from nextbasket.llm.near_copies import near_copies
from nextbasket.llm.words import BLOCK_BYTES, SHINGLE, keys, mix, shingle_hashes, text_blocks, word_hashes

WORDS, REACH = 20, 31
# Equal texts have their next equal window at most this many words on, so a passage ends within them.
BEYOND = 2 * REACH
# Eight bands of four rows find 98% of the paragraphs at similarity 0.8.
BANDS, ROWS = 8, 4
SIMILARITY = 0.8

_PER_WINDOW = WORDS - SHINGLE + 1
_INDEX_BITS = np.uint64(24)
_PLACES = keys(_PER_WINDOW, 21)


def _sliding_smallest(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest of ``values[i:i + reach]`` for every i."""
    n = len(values)
    padded = np.full((n // reach + 2) * reach, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    rows = padded.reshape(-1, reach)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[:n], behind[reach - 1:n + reach - 1])


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, first word, first byte, byte after the last, and shingle hashes of every paragraph window.

    The first and the last 20 words of a text are windows too, so that whole copies match to their ends.
    """
    hashes, at, starts, ends = word_hashes(data, offsets)
    places = np.maximum(np.diff(at) - WORDS + 1, 0)
    text = np.repeat(np.arange(len(places)), places)
    if not len(text):
        none = np.zeros(0, np.int64)
        return none, none, none, none, np.zeros((0, _PER_WINDOW), np.uint64)
    shingles, shingle_at = shingle_hashes(hashes, at)
    places_in_all = np.arange(len(text))
    within = places_in_all - np.repeat(np.cumsum(places) - places, places)
    place = shingle_at[text] + within
    # Between texts lies room that no window of positions reaches across.
    slot = places_in_all + REACH * text
    order = np.full(slot[-1] + 1, np.iinfo(np.uint64).max, np.uint64)
    here = shingles[place]
    # A word repeated over and over would start a window everywhere; one place in REACH is enough.
    begins = np.r_[True, (here[1:] != here[:-1]) | (text[1:] != text[:-1])]
    stays = (places_in_all - np.maximum.accumulate(np.where(begins, places_in_all, 0))) % REACH != 0
    order[slot] = (here >> _INDEX_BITS << _INDEX_BITS) | places_in_all.astype(np.uint64)
    order[slot[stays]] = np.iinfo(np.uint64).max
    smallest = _sliding_smallest(order, REACH)[slot[within <= np.maximum(places[text] - REACH, 0)]]
    smallest = smallest[smallest != np.iinfo(np.uint64).max] & ((np.uint64(1) << _INDEX_BITS) - np.uint64(1))
    outermost = np.flatnonzero((within == 0) | (within == places[text] - 1))
    chosen = np.union1d(smallest.astype(np.int64), outermost)
    word = at[text[chosen]] + within[chosen]
    base = offsets[text[chosen]]
    return text[chosen], within[chosen], starts[word] - base, ends[word + WORDS - 1] - base, \
        shingles[place[chosen][:, None] + np.arange(_PER_WINDOW)]


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window with its place and a hash of its words."""
    for batch in batches:
        for row, _, data, offsets in text_blocks(batch.column("text")):
            text, word, start, end, shingles = _windows(data, offsets)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(row + text)), "word": pa.array(word, pa.int32()),
                "start": pa.array(start, pa.int32()), "end": pa.array(end, pa.int32()),
                "window": pa.array(mix((shingles * _PLACES).sum(axis=1, dtype=np.uint64)).view(np.int64))})


def _paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line of 20 words or more with its place and a hash of its words."""
    kinds = pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.string()
    names = ["doc_id", "start", "end", "paragraph", "text"]
    for batch in batches:
        rows, size = [], 0
        for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
            at = 0
            for line in (batch.column("text")[i].as_py() or "").encode().split(b"\n"):
                words = line.split()
                if len(words) >= WORDS:
                    name = blake2b(b" ".join(words).lower(), digest_size=8).digest()
                    rows.append((doc_id, at + len(line) - len(line.lstrip()), at + len(line.rstrip()),
                                 int.from_bytes(name, "little", signed=True), line.decode()))
                at += len(line) + 1
            size += at
            if size > BLOCK_BYTES or i == len(batch) - 1:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 5, kinds)], names)
                rows, size = [], 0


def _outward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words that lead away from the windows in ``edges``, nearest first, and the bytes up to which they reach.

    An edge is twice the window's first word, plus one for the words after the window.
    """
    for batch in batches:
        asked = batch.column("edges").to_pylist()
        for row, last, data, offsets in text_blocks(batch.column("text")):
            hashes, at, starts, ends = word_hashes(data, offsets)
            texts, edges, words, reached = [], [], [], []
            for i in range(last - row):
                for edge in asked[row + i]:
                    word = min(at[i] + edge // 2, at[i + 1])
                    if edge % 2:
                        away, to = slice(word + WORDS, max(word + WORDS, min(word + WORDS + BEYOND, at[i + 1]))), ends
                    else:
                        away, to = slice(max(word - BEYOND, at[i]), word), starts
                    turn = 1 if edge % 2 else -1
                    texts.append(row + i)
                    edges.append(edge)
                    words.append(hashes[away][::turn].view(np.int64))
                    reached.append((to[away] - offsets[i])[::turn])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(texts, pa.int64())), pa.array(edges, pa.int64()),
                 pa.array(words, pa.list_(pa.int64())), pa.array(reached, pa.list_(pa.int64()))],
                ["doc_id", "edge", "words", "reached"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a sorted partition, the rows whose window a neighbour has too, and the first and the last row.

    Each row names the first row of its window in this partition; ``last``
    marks the partition's last row, whose window may go on in the next one.
    """
    waiting, before, origin = None, None, None
    for batch in batches:
        table = pa.Table.from_batches([batch] if waiting is None else [waiting, batch]).combine_chunks()
        if not len(table):
            continue
        window, doc_id, word = (table.column(c).to_numpy() for c in ("window", "doc_id", "word"))
        same = window[1:] == window[:-1]
        at = np.maximum.accumulate(np.where(np.r_[True, ~same], np.arange(len(window)), 0))
        first_doc, first_word = doc_id[at], word[at]
        if origin is not None:
            first_doc[at == 0], first_word[at == 0] = origin
        origin = first_doc[-1], first_word[-1]
        keep = np.r_[before is None or before == window[0], same]
        keep[:-1] |= same
        named = table.append_column("first_doc", pa.array(first_doc)).append_column("first_word", pa.array(first_word)) \
            .append_column("last", pa.array(np.zeros(len(window), bool)))
        yield from named.slice(0, len(table) - 1).filter(pa.array(keep[:-1])).to_batches()
        before = window[-2] if len(window) > 1 else before
        waiting = table.slice(len(table) - 1).to_batches()[0]
    if waiting is not None:
        end = [pa.array([origin[0]], pa.int64()), pa.array([origin[1]], pa.int32()), pa.array([True])]
        yield pa.RecordBatch.from_arrays(waiting.columns + end, waiting.schema.names + ["first_doc", "first_word", "last"])


def _with_first(equal: DataFrame) -> DataFrame:
    """The rows of :func:`_repeated` that an earlier document has too, with the window's ``first`` place.

    Only windows that end a partition can have begun in an earlier one. They are
    at most as many as partitions, so no row moves, however many share a window.
    """
    crossing = equal.where("last").groupBy("window").agg(F.min(F.struct("first_doc", "first_word")).alias("_before"))
    here = F.struct("first_doc", "first_word")
    first = F.least(here, F.coalesce("_before", here))
    return equal.join(F.broadcast(crossing), "window", "left") \
        .withColumn("first", first.cast("struct<doc_id: bigint, word: int>")) \
        .where("doc_id > first.doc_id").select("doc_id", "word", "start", "end", "first")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages that an earlier document (by doc_id) holds too.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    for each passage to remove: ``(doc_id, start, end, first_doc_ids)`` with the
    passage's first byte, the byte after its last, and the documents in which
    its parts come first. Texts under 20 words, empty and null texts and rows without a doc_id
    have no passages; rows that repeat a doc_id are one document. Repeats
    within one document are left alone.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    place = "doc_id long, word int, start int, end int, window long"
    # Ranges of (window, doc_id) deal a passage that very many documents share to several tasks.
    equal = stored(texts.mapInArrow(_placed, place).repartitionByRange("window", "doc_id", "word")
                   .sortWithinPartitions("window", "doc_id", "word")
                   .mapInArrow(_repeated, f"{place}, first_doc long, first_word int, last boolean"), "equal")
    return _merged(_extended(texts, stored(_joined_windows(_with_first(equal)), "joined")).union(_similar_paragraphs(texts)))


def _similar_paragraphs(texts: DataFrame) -> DataFrame:
    """Paragraphs of which an earlier document has a similar one."""
    paragraphs = texts.mapInArrow(_paragraphs, "doc_id long, start int, end int, paragraph long, text string")
    groups = near_copies(paragraphs.select(F.col("paragraph").alias("doc_id"), "text"), SIMILARITY, BANDS, ROWS)
    placed = stored(paragraphs.select("doc_id", "start", "end", "paragraph").join(
        groups.select(F.col("doc_id").alias("paragraph"), F.col("component_id").alias("group")), "paragraph"), "paragraphs")
    firsts = placed.groupBy("group").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("_last")).where("first < _last")
    return placed.join(firsts, "group").where("doc_id > first").select("doc_id", "start", "end", F.array("first").alias("firsts"))


def _joined_windows(repeats: DataFrame) -> DataFrame:
    """Join the windows of each document to passages.

    Neighbouring windows of one repeat start at most ``REACH`` words apart, so
    the few words that may lie between them belong to the repeat.
    """
    in_order = Window.partitionBy("doc_id").orderBy("word")
    opens = (F.col("word") > F.coalesce(F.lag("word").over(in_order), F.lit(-REACH - 1)) + REACH).cast("int")
    return repeats.withColumn("_opens", opens).withColumn("passage", F.sum("_opens").over(in_order)) \
        .groupBy("doc_id", "passage").agg(
            F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("first.doc_id").alias("firsts"),
            F.min(F.struct("word", "first")).alias("_left"), F.max(F.struct("word", "first")).alias("_right"))


def _extended(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """The passages with all words before and after them that the keeping document has there too."""
    side = lambda c, after: F.struct((2 * F.col(f"{c}.word").cast("long") + after).alias("edge"), F.col(f"{c}.first.doc_id").alias("first"),
                                     (2 * F.col(f"{c}.first.word").cast("long") + after).alias("first_edge"))
    edges = passages.select("doc_id", "passage", F.explode(F.array(side("_left", 0), side("_right", 1))).alias("_e")) \
        .select("doc_id", "passage", "_e.*")
    asked = stored(edges.select("doc_id", "edge").union(edges.select("first", "first_edge"))
                   .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("edge").alias("edges")), "edges")
    asked_texts, _ = split_by_membership(texts, "doc_id", asked.select("_doc"))
    away = stored(asked_texts.join(asked, F.col("doc_id") == F.col("_doc")).select("doc_id", "text", "edges")
                  .mapInArrow(_outward, "doc_id long, edge long, words array<long>, reached array<long>")
                  .dropDuplicates(["doc_id", "edge"]), "outward")
    same = F.zip_with("words", "_words", lambda x, y: F.coalesce(x == y, F.lit(False)))
    shared = F.array_position(F.concat(same, F.array(F.lit(False))), False) - 1
    reached = edges.join(away, ["doc_id", "edge"]) \
        .join(away.select(F.col("doc_id").alias("first"), F.col("edge").alias("first_edge"), F.col("words").alias("_words")),
              ["first", "first_edge"]) \
        .withColumn("_shared", shared.cast("int")).where("_shared > 0") \
        .select("doc_id", "passage", F.expr("reached[_shared - 1]").cast("int").alias("_to")) \
        .groupBy("doc_id", "passage").agg(F.min("_to").alias("_from"), F.max("_to").alias("_to"))
    return passages.join(reached, ["doc_id", "passage"], "left").select(
        "doc_id", F.least("start", "_from").alias("start"), F.greatest("end", "_to").alias("end"), "firsts")


def _merged(spans: DataFrame) -> DataFrame:
    """Spans of one document that overlap, as one."""
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return spans.withColumn("_opens", F.coalesce(F.col("start") >= before, F.lit(True)).cast("int")) \
        .withColumn("_passage", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("doc_id", "_passage").agg(
            F.min("start").alias("start"), F.max("end").alias("end"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("firsts")))).alias("first_doc_ids")).drop("_passage")


def _cut(text: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for t, removed in zip(text, spans):
        data, parts, at = t.encode(), [], 0
        for s in removed:
            parts.append(data[at:s["start"]].strip(b" "))
            at = s["end"]
        parts.append(data[at:].strip(b" "))
        out.append(b" ".join(p for p in parts if p).decode())
    return pd.Series(out)


def without_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages (see :func:`repeated_passages`) cut out of the texts.

    Every row stays, in the columns of ``docs``; a text that is one whole
    repeat becomes empty.
    """
    spans = stored(passages.groupBy(F.col("doc_id").alias("_doc")).agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_spans")), "spans")
    affected, others = split_by_membership(docs, "doc_id", spans.select("_doc"))
    joined = affected.join(spans, F.col("doc_id").cast("long") == F.col("_doc"), "left")
    cut = joined.where("_spans IS NOT NULL").withColumn("text", F.pandas_udf(_cut, "string")("text", "_spans"))
    return others.union(joined.where("_spans IS NULL").select(docs.columns)).union(cut.select(docs.columns))
