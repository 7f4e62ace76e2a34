"""Exact top-k search by integer inner product, as a Voronoi join.

A few vectors serve as pivots; every vector belongs to its nearest pivot. From
the size of each query group and the distances of the data to the pivots
follows a score that the k best partners of every query in the group reach at
least. Only data vectors that may reach it are copied to the group, in packed
blocks, and each pair of a query block and a data block is solved by one matrix
product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextbasket.llm.graph import stored

PIVOTS, QUERIES_AT_ONCE, VECTORS_AT_ONCE = 8, 512, 8192


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; a shorter vector ends in zeros."""
    out = np.zeros((len(column), width))
    sizes = np.diff(column.offsets.to_numpy())
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _packed(ids: np.ndarray, rows: np.ndarray, group: int, size: int) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(ids), size):
        yield pa.RecordBatch.from_pydict({"cell": pa.array([group], pa.int32()), "ids": [ids[i:i + size].tobytes()],
                                          "rows": [np.ascontiguousarray(rows[i:i + size]).tobytes()]})


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, except the query's own id.

    Both tables hold ``vec_id long`` and ``vector array<long>``. Returns
    ``(query_id, rank, vec_id, score)`` with ranks from 1 and ties to the
    smaller vec_id. Rows with a null id, a null vector or a null component take
    no part. Vectors of different length are compared on the places that both
    have. Rows that repeat an id count once. Scores must stay within 2**53.
    """
    usable = "vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    data, asked = (t.select("vec_id", "vector").where(usable).dropDuplicates(["vec_id"]) for t in (vectors, queries))
    data, asked = stored(data, "vectors"), stored(asked, "queries")
    pivots = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    width = data.agg(F.max(F.size("vector"))).first()[0] or 0
    centres = np.zeros((len(pivots), width))
    for row, p in zip(centres, pivots):
        row[:len(p["vector"])] = p["vector"]

    def cells(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gaps = np.sqrt(np.maximum((rows ** 2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres ** 2).sum(axis=1), 0))
        cell = gaps.argmin(axis=1)
        return cell, gaps[np.arange(len(rows)), cell]

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, gap = cells(_matrix(batch.column("vector"), width))
            yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int32()), pa.array(gap)], ["cell", "gap"])

    if not pivots:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    nearest = Window.partitionBy("cell").orderBy("gap")
    summaries = data.mapInArrow(summary, "cell int, gap double").withColumn("r", F.row_number().over(nearest)) \
        .where(F.col("r") <= k + 1).select("cell", "gap").collect()
    reach = {r["cell"]: r["gap"] for r in asked.mapInArrow(summary, "cell int, gap double").groupBy("cell").agg(F.max("gap").alias("gap")).collect()}
    length, products = np.linalg.norm(centres, axis=1), centres @ centres.T
    # For every query group, a score that k + 1 data vectors (one may be the query itself) are sure to reach.
    sure = {i: sorted((products[i, s["cell"]] - u * length[s["cell"]] - (length[i] + u) * s["gap"] for s in summaries),
                      reverse=True)[:k + 1] for i, u in reach.items()}
    floor = {i: s[-1] if len(s) > k else -np.inf for i, s in sure.items()}

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), width)
            own, size = rows @ centres.T, np.linalg.norm(rows, axis=1)
            for i, u in reach.items():
                may = own[:, i] + u * size >= floor[i] - 1e-6 * abs(floor[i]) if np.isfinite(floor[i]) else np.ones(len(ids), bool)
                yield from _packed(ids[may], rows[may], i, VECTORS_AT_ONCE)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), width)
            cell = cells(rows)[0]
            for i in np.unique(cell).tolist():
                yield from _packed(ids[cell == i], rows[cell == i], i, QUERIES_AT_ONCE)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q_rows, d_ids, d_rows in zip(*(batch.column(c).to_pylist() for c in ("q_ids", "q_rows", "ids", "rows"))):
                q, d = np.frombuffer(q_ids, np.int64), np.frombuffer(d_ids, np.int64)
                score = np.frombuffer(q_rows).reshape(len(q), -1) @ np.frombuffer(d_rows).reshape(len(d), -1).T
                score[q[:, None] == d] = -np.inf
                order = np.lexsort((np.broadcast_to(d, score.shape), -score), axis=1)[:, :k]
                best = np.take_along_axis(score, order, axis=1)
                real = np.isfinite(best)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(q, real.sum(axis=1))), pa.array(d[order][real]), pa.array(best[real].astype(np.int64))],
                    ["query_id", "vec_id", "score"])

    packed = "cell int, ids binary, rows binary"
    blocks = asked.mapInArrow(groups, packed).select("cell", F.col("ids").alias("q_ids"), F.col("rows").alias("q_rows"))
    found = data.mapInArrow(copies, packed).join(blocks, "cell").select("q_ids", "q_rows", "ids", "rows") \
        .mapInArrow(solve, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
