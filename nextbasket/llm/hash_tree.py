"""A manifest of a table as a forest of hash trees, with a proof for every row.

Rows of one group, in order, are the leaves of a tree; every ``arity``
neighbours become one node until one is left, and the roots of the groups make
a last tree in the same way. A node is only hashed once all its children are,
so nodes are labelled in the order in which they can be worked off, and a
priority queue by label brings each digest to its parent. A second sweep in the
reverse order hands each node's proof down to its children. Sorted tables are
the queue between blocks of neighbouring leaves, a heap is the queue inside a
block, so no task holds more than one block.
"""

from __future__ import annotations

import math
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbasket.llm.graph import stored

# Leaves of one block at most.
BLOCK_LEAVES = 1 << 13
_STEP = pa.struct([("left", pa.binary()), ("right", pa.binary())])


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row: of every column ``-`` if null, else its UTF-8 length, ``:`` and its text."""
    text = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def _joined(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _sweep(leaves: list[str], arity: int, levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The node ``levels`` above the leaves, and the children of every node by its label."""
    queue, children = [(0, place, digest) for place, digest in enumerate(leaves)], {}
    while queue[0][0] < levels:
        level, place, digest = heappop(queue)
        parent, run = (level + 1, place // arity), [digest]
        while queue and queue[0][0] == level and queue[0][1] // arity == parent[1]:
            run.append(heappop(queue)[2])
        children[parent] = run
        heappush(queue, (*parent, _joined(run)))
    return queue[0][2], children


def _steps(leaves: list[str], arity: int, levels: int) -> list[list[tuple[bytes, bytes]]]:
    """The siblings on the way from every leaf up to the node ``levels`` above, before and after it."""
    children = _sweep(leaves, arity, levels)[1]
    waiting = {(levels, 0): []}
    for (level, place), run in reversed(children.items()):
        above = waiting.pop((level, place))
        raw = [bytes.fromhex(d) for d in run]
        for i in range(len(run)):
            waiting[level - 1, place * arity + i] = [(b"".join(raw[:i]), b"".join(raw[i + 1:])), *above]
    return [waiting[0, i] for i in range(len(leaves))]


def _in_order(block: pa.Table, arity: int, height: int) -> tuple[pa.Table, list[str], int]:
    """A block with its digests in order, and the levels to sweep: up to a single node, ``height`` at most."""
    block, levels = block.sort_by("place"), 0
    while levels < height and arity ** levels < block.column("nodes")[0].as_py():
        levels += 1
    return block, block.column("digest").to_pylist(), levels


def _up(arity: int, height: int):
    def run(block: pa.Table) -> pa.Table:
        block, digests, levels = _in_order(block, arity, height)
        above = -(-block.column("nodes")[0].as_py() // arity ** height)
        return pa.table({"tree": block.column("tree")[:1], "place": block.column("block")[:1],
                         "digest": [_sweep(digests, arity, levels)[0]], "nodes": pa.array([above], pa.int64())})

    return run


def _down(arity: int, height: int):
    def run(block: pa.Table) -> pa.Table:
        block, digests, levels = _in_order(block, arity, height)
        return block.select(["tree", "place", "block"]).append_column("steps", pa.array(
            [[{"left": a, "right": b} for a, b in s] for s in _steps(digests, arity, levels)], pa.list_(_STEP)))

    return run


def _numbered(leaves: DataFrame) -> DataFrame:
    """Leaves ``(tree, name, digest)`` with their ``place`` in the tree, by name and digest, and the tree's ``nodes``.

    Places are counted in sorted ranges that are then moved on by the leaves
    before them, so one large tree is numbered by many tasks.
    """
    order = ["tree", "name", "digest"]
    ranged = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.spark_partition_id()), "leaves")
    parts = ranged.groupBy("tree", "_part").agg(F.min("_at").alias("_from"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    parts = parts.select("tree", "_part", (before - F.col("_from")).alias("_shift"), F.sum("_n").over(tree).alias("nodes"))
    return ranged.join(parts, ["tree", "_part"]).select(*order, (F.col("_at") + F.col("_shift")).alias("place"), "nodes")


def _forest(leaves: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """The root of every tree as ``(tree, root)``, and ``leaves`` with their ``place`` and ``proof``."""
    height = max(int(math.log(BLOCK_LEAVES + 0.5, arity)), 1)
    block = F.expr(f"place div {arity ** height}").alias("block")
    numbered = stored(_numbered(leaves), "places")
    sweeps = [numbered.select("tree", "place", "digest", "nodes", block)]
    while True:
        above = stored(sweeps[-1].groupBy("tree", "block").applyInArrow(
            _up(arity, height), "tree string, place long, digest string, nodes long"), "nodes")
        if (above.agg(F.max("nodes")).first()[0] or 1) == 1:
            break
        sweeps.append(above.select("*", block))
    proofs = above.select("tree", "place", F.array().cast("array<struct<left: binary, right: binary>>").alias("proof"))
    for nodes in reversed(sweeps):
        steps = nodes.groupBy("tree", "block").applyInArrow(
            _down(arity, height), "tree string, place long, block long, steps array<struct<left: binary, right: binary>>")
        proofs = steps.join(proofs.select("tree", F.col("place").alias("block"), "proof"), ["tree", "block"]) \
            .select("tree", "place", F.concat("steps", "proof").alias("proof"))
    return above.select("tree", F.col("digest").alias("root")), numbered.drop("nodes").join(proofs, ["tree", "place"])


def manifest(docs: DataFrame, columns: list[str], group: str = "lang", arity: int = 2) -> DataFrame:
    """A digest and a proof for every row of ``docs``, and the digests of its group and of the whole table.

    Returns ``(doc_id, leaf, subroot, root, proof)``. Leaves are the rows' digests over ``columns``, sorted by
    doc_id within each value of ``group``, nulls first among the groups. The
    last run of nodes may be short; even one node alone is hashed again while
    others stand beside it. ``proof`` holds the siblings of every node from the
    leaf to the root, those before it and those after it. Rows that repeat a
    doc_id are leaves of their own, in the order of their digests; rows without
    a doc_id are left out.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    rows = docs.where("doc_id IS NOT NULL").select(tree.alias("tree"), F.col("doc_id").cast("long").alias("name"), row_digest(columns).alias("digest"))
    roots, leaves = _forest(rows, arity)
    roots = stored(roots, "roots")
    whole, groups = _forest(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")), arity)
    groups = groups.select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("proof").alias("_above")).crossJoin(whole.select("root"))
    return leaves.join(stored(groups, "groups"), "tree").select(
        F.col("name").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", F.concat("proof", "_above").alias("proof"))


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(_hex(step["left"]), node, _hex(step["right"])), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(_hex(step["left"]), _hex(step["right"]))), ""), 256)


def verify(docs: DataFrame, entries: DataFrame, columns: list[str]) -> DataFrame:
    """Check ``docs`` against the entries of an earlier :func:`manifest` over the same columns.

    Adds ``folded_root``, the root that follows from a row as it is now, and
    ``verified``, whether that is the root. Entries whose row is gone have no
    folded root and are not verified; rows without an entry are left out. Rows
    that repeat a doc_id are matched in the order of their digests.
    """
    turn = lambda digest: F.row_number().over(Window.partitionBy("doc_id").orderBy(digest))
    now = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), row_digest(columns).alias("_now"))
    now = now.withColumn("_turn", turn("_now"))
    return entries.withColumn("_turn", turn("leaf")).join(now, ["doc_id", "_turn"], "left") \
        .withColumn("folded_root", folded(F.col("_now"), F.col("proof"))) \
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("_turn", "_now")
