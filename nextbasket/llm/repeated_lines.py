"""Lines that repeat across documents, and texts without the repeats.

Distinct lines that several documents hold are indexed by minimal perfect
hashes, one for each shard of the hash range. A shard is a few compact arrays:
for every line a fingerprint, the number of documents and the first of them.
Documents send only the hashes of their lines to the shards and probe the
arrays there, so neither texts nor lines are joined. Shards that hold frequent
lines are copied, and every document asks one of the copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbasket.llm import perfect_hash
from nextbasket.llm.graph import stored
from nextbasket.llm.members import split_by_membership
from nextbasket.llm.words import BLOCK_BYTES, mix

# Lines of one shard, whose arrays take about 20 bytes a line.
SHARD_LINES = 1 << 15
_FACTS = np.dtype([("check", "<u8"), ("first", "<i8"), ("documents", "<i8")])


def _line_key(line: bytes, least_chars: int) -> bytes | None:
    """Hash of a line without outer white space and case, None if it has fewer code points."""
    key = line.strip().lower()
    if len(key) < least_chars or len(key) < 4 * least_chars and len(key.decode()) < least_chars:
        return None
    return blake2b(key, digest_size=16).digest()


def _keys(text: str | None, least_chars: int) -> set[bytes]:
    found = {_line_key(line, least_chars) for line in (text or "").encode().split(b"\n")}
    found.discard(None)
    return found


def _held(least_chars: int):
    """Every line of a document once, as the two halves of its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, keys = batch.column("doc_id"), [], []
            for i in range(len(batch)):
                found = _keys(batch.column("text")[i].as_py(), least_chars)
                rows += [i] * len(found)
                keys += found
                if 16 * len(keys) > BLOCK_BYTES or i == len(batch) - 1:
                    halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(rows, pa.int64())), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                        ["doc_id", "line", "check"])
                    rows, keys = [], []

    return run


def _shard(lines: np.ndarray, shards: int) -> np.ndarray:
    return (mix(lines.view(np.uint64)) % np.uint64(shards)).astype(np.int64)


def _asked(least_chars: int, shards: int, copies: np.ndarray):
    """The line hashes of every document, one row for each shard it asks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, size = batch.column("doc_id").to_pylist(), [], 0
            for i, doc_id in enumerate(ids):
                keys = np.frombuffer(b"".join(_keys(batch.column("text")[i].as_py(), least_chars)), np.int64).reshape(-1, 2)
                shard = _shard(keys[:, 0], shards)
                turn = int(mix(np.array([doc_id], np.int64).view(np.uint64))[0] >> np.uint64(1))
                for s in np.unique(shard):
                    found.append((int(s), turn % int(copies[s]), doc_id, keys[shard == s].tobytes()))
                size += len(keys)
                if 16 * size > BLOCK_BYTES or i == len(ids) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                        ["shard", "copy", "doc_id", "keys"])
                    found, size = [], 0

    return run


def _index(lines: pa.Table) -> pa.Table:
    """The arrays of one shard."""
    line, check, first, documents = (lines.column(c).to_numpy() for c in ("line", "check", "first", "documents"))
    keys = np.column_stack([line, check]).view(np.uint64)
    sizes, bits = perfect_hash.build(keys)
    facts = np.zeros(len(keys), _FACTS)
    facts[perfect_hash.Numbers(sizes, bits)(keys)] = list(zip(keys[:, 1], first, documents))
    return pa.table({"shard": lines.column("shard")[:1], "weight": pa.array([int(documents.sum())]),
                     "levels": pa.array([sizes.tobytes()], pa.binary()), "bits": pa.array([bits.tobytes()], pa.binary()),
                     "facts": pa.array([facts.tobytes()], pa.binary())})


def _probe(least_documents: int):
    """Of a partition in which each shard comes before those who ask it, the lines to drop."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = facts = None
        for batch in batches:
            arrives = np.flatnonzero(batch.column("facts").is_valid().to_numpy(zero_copy_only=False))
            for start, end in zip(np.r_[0, arrives], np.r_[arrives, len(batch)]):
                if start in arrives:
                    levels, bits, found = (batch.column(c)[int(start)].as_py() for c in ("levels", "bits", "facts"))
                    numbers = perfect_hash.Numbers(np.frombuffer(levels, np.int64), np.frombuffer(bits, np.uint8))
                    facts, start = np.frombuffer(found, _FACTS), start + 1
                if start >= end or numbers is None:
                    continue
                asked = batch.slice(start, end - start)
                parts = asked.column("keys").to_pylist()
                keys = np.frombuffer(b"".join(parts), np.uint64).reshape(-1, 2)
                doc_id = np.repeat(asked.column("doc_id").to_numpy(), [len(p) // 16 for p in parts])
                number = numbers(keys)
                fact = facts[number]
                drop = (number >= 0) & (fact["check"] == keys[:, 1]) & (fact["documents"] >= least_documents) & (fact["first"] != doc_id)
                yield pa.RecordBatch.from_arrays([pa.array(doc_id[drop]), pa.array(keys[drop, 0].view(np.int64))], ["doc_id", "line"])

    return run


def repeated_lines(docs: DataFrame, least_chars: int = 10, least_documents: int = 2) -> DataFrame:
    """Lines that a document has to drop because an earlier one holds them: ``(doc_id, line)``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Lines end at
    ``\\n`` and are equal if they are so without ASCII white space at both ends
    and with A-Z in lower case. Lines of fewer than ``least_chars`` code points
    or in fewer than ``least_documents`` documents stay. ``line`` is the line's
    hash. Rows that repeat a doc_id are one document, though each counts when
    ``least_documents`` is over 2; rows without a doc_id or a text have no lines.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    held = texts.mapInArrow(_held(least_chars), "doc_id long, line long, check long")
    shared = stored(held.groupBy("line", "check").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("_last"), F.count("*").alias("documents"))
        .where("first < _last").drop("_last"), "lines")
    shards = shared.count() // SHARD_LINES + 1
    numbered = F.pandas_udf(lambda line: pd.Series(_shard(line.to_numpy(), shards)), "long")
    index = stored(shared.withColumn("shard", numbered("line")).groupBy("shard").applyInArrow(
        _index, "shard long, weight long, levels binary, bits binary, facts binary"), "shards")
    # One number for each shard; together the copies are about as many as there are shuffle partitions.
    weights = np.ones(shards)
    for row in index.select("shard", "weight").toLocalIterator():
        weights[row["shard"]] = row["weight"]
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    copies = np.ceil((weights + weights.mean()) * partitions / (2 * weights.sum())).astype(np.int64)
    copied = index.join(F.broadcast(spark.createDataFrame(
        [(s, int(n)) for s, n in enumerate(copies)], "shard long, _copies long")), "shard") \
        .select("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)).alias("copy"), "levels", "bits", "facts")
    asked = texts.mapInArrow(_asked(least_chars, shards, copies), "shard long, copy long, doc_id long, keys binary")
    return copied.unionByName(asked, allowMissingColumns=True) \
        .repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("doc_id").asc_nulls_first()) \
        .mapInArrow(_probe(least_documents), "doc_id long, line long")


def without_repeated_lines(docs: DataFrame, least_chars: int = 10, least_documents: int = 2) -> DataFrame:
    """``docs`` without the lines that an earlier document (by doc_id) holds too.

    See :func:`repeated_lines` for which lines those are; all other lines stay
    as they are, in order. Adds ``n_lines``, the lines before, and
    ``n_dropped``; existing columns of these names are replaced. Every row
    stays, in the columns of ``docs``. A null text stays null and counts as one
    line, as an empty text does.
    """
    kept = docs.drop("n_lines", "n_dropped")
    lines = stored(repeated_lines(docs, least_chars, least_documents).groupBy(F.col("doc_id").alias("_doc"))
                   .agg(F.collect_set("line").alias("_lines")), "dropped")

    def cut(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        out = []
        for text, hashes in zip(texts, dropped):
            gone, parts = set(hashes), (text or "").encode().split(b"\n")
            stay = [p for p in parts if (key := _line_key(p, least_chars)) is None
                    or int.from_bytes(key[:8], "little", signed=True) not in gone]
            out.append((b"\n".join(stay).decode() if text is not None else None, len(parts) - len(stay)))
        return pd.DataFrame(out, columns=["text", "n_dropped"])

    affected, others = split_by_membership(kept, "doc_id", lines.select("_doc"))
    joined = affected.join(lines, F.col("doc_id").cast("long") == F.col("_doc"), "left")
    count = (F.length(F.coalesce("text", F.lit(""))) - F.length(F.replace(F.coalesce("text", F.lit("")), F.lit("\n"), F.lit(""))) + 1) \
        .cast("long").alias("n_lines")
    names = [F.col(f"`{c}`") for c in kept.columns]
    changed = joined.where("_lines IS NOT NULL").withColumn("_cut", F.pandas_udf(cut, "text string, n_dropped long")("text", "_lines"))
    untouched = others.select(*names, count, F.lit(0).cast("long").alias("n_dropped")).union(
        joined.where("_lines IS NULL").select(*names, count, F.lit(0).cast("long").alias("n_dropped")))
    return untouched.union(changed.select(
        *(F.col("_cut.text") if c == "text" else F.col(f"`{c}`") for c in kept.columns), count, "_cut.n_dropped"))
