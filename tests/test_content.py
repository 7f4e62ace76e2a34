"""Content recommender: worked fixture, approximate search recall, learned vectors."""

from __future__ import annotations

import math

import duckdb
import pytest
from nextbasket.plans import content as content_jobs


def _recall(exact, approx, key, other):
    want, got = {}, {}
    for r in exact:
        want.setdefault(r[key], set()).add(r[other])
    for r in approx:
        got.setdefault(r[key], set()).add(r[other])
    shares = [len(want[k] & got.get(k, set())) / len(want[k]) for k in want]
    return sum(shares) / len(shares)


def test_similar_items_approx_recall(spark, sf01):
    exact = content_jobs.similar_items(spark, sf01).collect()
    approx = content_jobs.similar_items_approx(spark, sf01).collect()
    assert _recall(exact, approx, "group_id", "similar_group_id") >= 0.9
    pairs = [(r.group_id, r.similar_group_id) for r in approx]
    assert len(pairs) == len(set(pairs))
    assert all(a != b for a, b in pairs)
    exact_cos = {(r.group_id, r.similar_group_id): r.cosine for r in exact}
    for r in approx:
        if (r.group_id, r.similar_group_id) in exact_cos:
            assert math.isclose(r.cosine, exact_cos[(r.group_id, r.similar_group_id)], rel_tol=1e-9)


def test_content_recommend_approx_recall(spark, sf01):
    exact = content_jobs.content_recommend(spark, sf01).collect()
    approx = content_jobs.content_recommend_approx(spark, sf01).collect()
    assert _recall(exact, approx, "customer_key", "group_id") >= 0.9
    assert {r.customer_key for r in approx} == {r.customer_key for r in exact}


def test_item2vec_places_cobought_groups_closer(spark, sf01):
    vectors = content_jobs.item2vec(spark, sf01).toPandas()
    assert len(vectors) > 0
    assert all(len(v) == 32 and all(math.isfinite(x) for x in v) for v in vectors.vector)
    con = duckdb.connect()
    con.register("v", vectors)
    con.execute(f"CREATE VIEW receipt_lines AS SELECT * FROM '{sf01}/receipt_lines.parquet'")
    con.execute(f"CREATE VIEW products AS SELECT * FROM '{sf01}/products.parquet'")
    stats = con.execute("""
        WITH p AS (SELECT DISTINCT l.customer_key, l.ts, pr.group_id FROM receipt_lines l
                   JOIN products pr USING (sku_id)
                   WHERE l.customer_key IS NOT NULL AND l.ts IS NOT NULL AND pr.group_id IS NOT NULL),
        co AS (SELECT a.group_id AS x, b.group_id AS y, count(*) AS n FROM p a JOIN p b
               ON a.customer_key = b.customer_key AND a.ts = b.ts AND a.group_id < b.group_id GROUP BY 1, 2),
        pairs AS (SELECT a.group_id AS x, b.group_id AS y, list_cosine_similarity(a.vector, b.vector) AS c
                  FROM v a JOIN v b ON a.group_id < b.group_id)
        SELECT avg(c) FILTER (WHERE n >= 50), avg(c) FILTER (WHERE n IS NULL)
        FROM pairs LEFT JOIN co USING (x, y)""").fetchall()[0]
    assert stats[0] > stats[1]
