"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its distinct five-word shingles. One hash function
splits that set into bins and keeps the smallest value of each; an empty bin
borrows from the first filled bin in an order fixed for that bin (optimal
densification), so short texts have full signatures too. Bins are cut into
bands, and documents that agree on a band share a bucket. A bucket of any size
gives one star of candidate links: each member with the member that meets most
others over all buckets, which in a family of edited copies is the text they
were made from. Buckets whose members are then still in different groups, as in
a family whose original is missing, are compared pair by pair, in blocks. Every
link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbasket.llm.graph import components, stored
from nextbasket.llm.members import split_by_membership
from nextbasket.llm.words import keys, mix, shingle_hashes, text_blocks, word_hashes

# 32 bands of eight rows find 99.7% of the pairs at similarity 0.8 and nearly all at 0.85.
BINS, ROWS = 256, 8
# Shingles of the members that one block of a bucket holds; a task compares two blocks.
# Full sets leave a task in batches of as many.
BLOCK_SHINGLES = 1 << 18


def _lending_order() -> np.ndarray:
    """For every bin, the turn at which it asks each other bin."""
    tickets = mix(np.arange(BINS * BINS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).reshape(BINS, BINS)
    return tickets.argsort(axis=1).argsort(axis=1).astype(np.int16)


_ORDER, _PLACES, _BANDS = _lending_order(), keys(ROWS, 11), keys(BINS // ROWS, 12)


def band_keys(shingles: np.ndarray, bands: int = BINS // ROWS, rows: int = ROWS) -> np.ndarray:
    """Bucket keys of a sorted array of distinct shingle hashes, one for each band of ``rows`` bins."""
    used, bins = bands * rows, (shingles >> np.uint64(64 - 8)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
    filled = bins[first]
    signature = np.zeros(BINS, np.uint64)
    signature[filled] = shingles[first]
    vacant = np.ones(BINS, bool)
    vacant[filled] = False
    empty = np.flatnonzero(vacant[:used])
    if len(empty):
        signature[empty] = signature[filled[_ORDER[empty[:, None], filled].argmin(axis=1)]]
    return mix((signature[:used].reshape(-1, rows) * _PLACES[:rows]).sum(axis=1, dtype=np.uint64) + _BANDS[:bands])


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text."""
    for row, _, data, offsets in text_blocks(batch.column("text")):
        shingles, at = shingle_hashes(*word_hashes(data, offsets)[:2])
        for i in range(len(at) - 1):
            yield row + i, np.unique(shingles[at[i]:at[i + 1]])


def _signatures(batches: Iterator[pa.RecordBatch], *shape: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, bands = [], [], []
        for _, found in _sets(batch):
            sizes.append(len(found))
            prints.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            bands.append(band_keys(found, *shape).view(np.int64) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("size"), batch.column("print"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "size", "print", "n_shingles", "set_id", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, rows, size = batch.column("doc_id"), [], 0
        for row, found in _sets(batch):
            rows.append((row, found.view(np.int64)))
            size += len(found)
            if size > BLOCK_SHINGLES or row == len(batch) - 1:
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([r for r, _ in rows])), pa.array([s for _, s in rows], pa.list_(pa.int64()))],
                    ["doc_id", "shingles"])
                rows, size = [], 0


def shared_buckets(members: DataFrame) -> DataFrame:
    """The rows of ``members (key, node, n)`` whose bucket has other members too, with the bucket's ``_size``."""
    shared = members.groupBy("key").agg(F.count("*").alias("_size")).where("_size > 1")
    return stored(members.join(shared, "key"), "buckets")


def star_links(buckets: DataFrame, similarity: float) -> DataFrame:
    """Candidate links ``(a, b)`` of :func:`shared_buckets`, n being the size of the node's set.

    Nodes whose sizes alone rule out the similarity are not paired.
    """
    meets = buckets.groupBy("node").agg(F.sum("_size").alias("_meets"))
    centres = buckets.join(meets, "node").groupBy("key").agg(
        F.max(F.struct("_meets", (-F.col("node")).alias("_minus"), "n")).alias("_centre"))
    return buckets.join(centres, "key") \
        .select((-F.col("_centre._minus")).alias("a"), F.col("node").alias("b"), F.col("_centre.n").alias("_n"), "n") \
        .where("a <> b").where(_alike(F.least("n", "_n"), F.greatest("n", "_n"), similarity)).select("a", "b").distinct()


def _alike(common, either, similarity: float):
    """Whether the counts reach the similarity, which they may meet exactly."""
    return common >= similarity * either - 1e-9


def _open_blocks(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of blocks ``(key, i, j)`` of buckets that hold several groups, with their members.

    The largest group of a bucket is not compared with itself: its blocks are
    numbered after those of the other members and meet only these. Buckets with
    the same members are compared once.
    """
    members = buckets.where("_size > 2").join(groups, "node", "left") \
        .select("key", "node", "n", F.coalesce("component", "node").alias("component"))
    prints = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"_print{i}") for i in range(2)]
    parts = members.groupBy("key", "component").agg(F.sum("n").alias("_n"), F.count("*").alias("_size"), *prints)
    several = parts.groupBy("key").agg(
        F.max(F.struct("_n", "component")).alias("_main"), F.sum("_n").alias("_all"), F.sum("_size").alias("_size"),
        F.count("*").alias("_parts"), *(F.bit_xor(f"_print{i}").alias(f"_print{i}") for i in range(2))).where("_parts > 1")
    blocks = lambda n: F.ceil(n / BLOCK_SHINGLES)
    several = several.groupBy("_size", "_print0", "_print1").agg(F.min(F.struct("key", "_main", "_all")).alias("_b")).select(
        "_b.key", F.col("_b._main.component").alias("_main"), blocks(F.col("_b._main._n")).alias("_main_blocks"),
        blocks(F.col("_b._all") - F.col("_b._main._n")).alias("_blocks"))
    in_main, place = F.col("component") == F.col("_main"), F.xxhash64("node", F.lit("block"))
    own = F.when(in_main, F.col("_blocks") + F.pmod(place, "_main_blocks")).otherwise(F.pmod(place, "_blocks"))
    others = F.when(in_main, F.col("_blocks")).otherwise(F.col("_blocks") + F.col("_main_blocks"))
    return members.join(several, "key").withColumn("_own", own) \
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1))) \
        .select("key", F.least("_own", "_other").alias("i"), F.greatest("_own", "_other").alias("j"), "node", "component",
                (F.col("_own") <= F.col("_other")).alias("first"))


def _links_between_groups(similarity: float):
    def compare(members: pa.Table) -> pa.Table:
        """Links that join different groups; members that a link has joined are not compared again."""
        node, first = members.column("node").to_numpy(), members.column("first").to_numpy()
        group = members.column("component").to_numpy().copy()
        sets = members.column("shingles").combine_chunks()
        at = sets.offsets.to_numpy() - sets.offsets[0].as_py()
        sizes, found = np.diff(at), []
        number = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
        mine = np.zeros(len(number), np.int32)
        for i in np.flatnonzero(first):
            if (group == group[i]).all():
                continue
            mine[number[at[i]:at[i + 1]]] = 1
            common = np.add.reduceat(mine[number], at[:-1])
            mine[number[at[i]:at[i + 1]]] = 0
            near = np.flatnonzero((group != group[i]) & _alike(common, sizes + sizes[i] - common, similarity))
            joined, one = np.unique(group[near], return_index=True)
            found += [(node[i], node[k]) for k in near[one]]
            group[np.isin(group, joined)] = group[i]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def near_copies(docs: DataFrame, similarity: float = 0.8, bands: int = BINS // ROWS, rows: int = ROWS) -> DataFrame:
    """Group the documents whose shingle sets have a Jaccard similarity of ``similarity`` or more.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns
    ``(doc_id, n_shingles, component_id, kept)``, one row for each distinct
    doc_id: the component is the smallest doc_id reachable over links, and only
    that document is kept. Null and empty texts have no shingles, stay alone
    and are kept. Fewer ``bands`` of fewer ``rows`` make short texts cheaper.
    Rows that repeat a doc_id count as one document with the longest of their
    texts; rows without a doc_id are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL") \
        .select("*", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"), F.xxhash64("text").alias("print"))
    signatures = stored(
        texts.mapInArrow(lambda batches: _signatures(batches, bands, rows), "doc_id long, size int, print long, n_shingles long, set_id binary, bands array<long>")
        .groupBy("doc_id").agg(F.max(F.struct("size", "print", "n_shingles", "set_id", "bands")).alias("s"), F.count("*").alias("_rows"))
        .select("doc_id", "s.n_shingles", "s.set_id", "s.bands", "_rows"), "signatures")
    # Documents with equal sets are one node from here on, named after the smallest of them.
    classes = stored(signatures.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")), "classes")
    buckets = shared_buckets(classes.select("node", "n", F.explode("bands").alias("key")))
    candidates = stored(star_links(buckets, similarity), "candidates")
    linked = buckets.select(F.col("node").alias("doc_id")).distinct()
    asked, _ = split_by_membership(texts, "doc_id", linked)
    if not signatures.where("_rows > 1").isEmpty():
        asked = asked.groupBy("doc_id").agg(F.max_by("text", F.struct("size", "print")).alias("text"))
    sets = stored(asked.join(linked, "doc_id", "left_semi")
                  .mapInArrow(_full_sets, "doc_id long, shingles array<long>"), "sets")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_b"))
    common = F.size(F.array_intersect("_a", "_b"))
    links = candidates.join(left, "a").join(right, "b") \
        .where(_alike(common, F.size("_a") + F.size("_b") - common, similarity)).select("a", "b")
    groups = components(links)
    missed = _open_blocks(buckets, groups).join(sets.withColumnRenamed("doc_id", "node"), "node") \
        .groupBy("key", "i", "j").applyInArrow(_links_between_groups(similarity), "a long, b long")
    named = classes.select("set_id", "node").join(components(groups.union(missed)), "node", "left") \
        .select("set_id", F.coalesce("component", "node").alias("component"))
    return signatures.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
