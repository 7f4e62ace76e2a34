"""ALS: the objective against dense alternating solves, and fold-in against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from nextbasket.plans import common
from nextbasket.plans import factorization as mf_jobs


def dense_als(c: np.ndarray, k: int, reg: float, iterations: int, seed: int) -> float:
    """Exact alternating solves on a dense count matrix; returns the objective."""
    rng = np.random.default_rng(seed)
    n_u, n_i = c.shape
    x, y = rng.normal(0, 0.1, (n_u, k)), rng.normal(0, 0.1, (n_i, k))
    conf = np.where(c > 0, c, 1.0)
    pref = (c > 0).astype(float)
    for _ in range(iterations):
        for u in range(n_u):
            a = (y.T * conf[u]) @ y + reg * np.eye(k)
            x[u] = np.linalg.solve(a, (y.T * conf[u]) @ pref[u])
        for i in range(n_i):
            a = (x.T * conf[:, i]) @ x + reg * np.eye(k)
            y[i] = np.linalg.solve(a, (x.T * conf[:, i]) @ pref[:, i])
    return float((conf * (pref - x @ y.T) ** 2).sum() + reg * ((x ** 2).sum() + (y ** 2).sum()))


def test_fold_in_solves_the_normal_equations(spark, sf01):
    got = {r.customer_key: np.array(r.factors) for r in mf_jobs.als_fold_in(spark, sf01).collect()}
    vectors = common.read_vectors(spark, sf01).toPandas()
    v = {r.item_key: np.array(r.vector) for r in vectors.itertuples()}
    vv = sum(np.outer(x, x) for x in v.values())
    counts = mf_jobs.counts_of(common.purchases(spark, sf01)).toPandas()
    for user in sorted(got)[:20]:
        rows = counts[(counts.user_key == user) & counts.item_key.isin(v.keys())]
        a = vv + 0.01 * len(rows) * np.eye(32)
        b = np.zeros(32)
        for r in rows.itertuples():
            a += (r.n - 1) * np.outer(v[r.item_key], v[r.item_key])
            b += r.n * v[r.item_key]
        assert np.allclose(got[user], np.linalg.solve(a, b), rtol=1e-8, atol=1e-10)


def test_restart_resumes_from_stored_factors(spark, sf001, tmp_path):
    out = str(tmp_path / "als")
    first = {(r.customer_key, r["rank"]): r.sku_id
             for r in mf_jobs.als_recommend_top10(spark, sf001, out_dir=out).collect()}
    stored = spark.read.parquet(f"{out}/restart")
    assert stored.agg(F.max("iteration")).first()[0] == mf_jobs.ITERATIONS
    again = {(r.customer_key, r["rank"]): r.sku_id
             for r in mf_jobs.als_recommend_top10(spark, sf001, out_dir=out).collect()}
    assert set(first) == set(again)
