"""Many logistic regressions at once against Newton's method, one by one."""

from __future__ import annotations

import numpy as np
import pytest

from nextbasket.operators import linear_classifiers as linear
from nextbasket.plans import classifiers


def _newton(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    x, fixed = np.hstack([x, np.ones((len(x), 1))]), np.r_[np.full(x.shape[1], penalty), 0]
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + np.diag(fixed), x.T @ (p - y) / len(x) + fixed * w)
    return w


def test_all_targets_reach_their_own_optimum(spark):
    pick = np.random.default_rng(2)
    x = (pick.random((300, 12)) < 0.4).astype(float)
    y = (pick.random((300, 5)) < 1 / (1 + np.exp(3 - x[:, :5] * 3 - x[:, 5:10]))).astype(float)
    y[:, 3], y[:, 4] = 0, 1
    rows = [(i, np.flatnonzero(x[i]).tolist(), np.flatnonzero(y[i]).tolist()) for i in range(300)]
    examples = spark.createDataFrame(rows, "user_key long, features array<int>, labels array<int>")
    found = linear.fit_logistic(examples, 12, range(1, 5), [0.01, 1.0])
    for p, penalty in enumerate([0.01, 1.0]):
        for j in (1, 2):
            assert np.allclose(found[p, :, j - 1], _newton(x, y[:, j], penalty), atol=1e-3)
        assert list(found[p, -1, 2:]) == [-np.inf, np.inf]
    n, positives, losses = linear.log_losses(examples, 12, range(1, 5), list(found))
    given = 1 / (1 + np.exp(-(x @ found[0, :-1, 0] + found[0, -1, 0])))
    assert n == 300 and positives[0] == y[:, 1].sum()
    assert losses[0, 0] == pytest.approx(-np.log(np.where(y[:, 1] == 1, given, 1 - given)).mean())
    top = linear.best_targets(examples, 12, found[0], 2).where("user_key = 0").collect()
    assert [r.target for r in top][0] == 3 and len(top) == 2


def test_every_group_has_one_chosen_classifier(spark, sf001, tmp_path):
    found = classifiers.choose_group_classifiers(spark, sf001, f"{tmp_path}/out").toPandas()
    assert (found.groupby("group_id").chosen.sum() == 1).all() and (found.groupby("group_id").size() == 4).all()
    best = found.loc[found.groupby("group_id").log_loss.idxmin()].set_index("group_id").log_loss
    chosen = found[found.chosen].set_index("group_id").log_loss
    assert np.allclose(chosen.sort_index(), best.sort_index())
    stored = spark.read.parquet(f"{tmp_path}/out/classifiers").toPandas().set_index("group_id").candidate
    assert (found[found.chosen].set_index("group_id").candidate.sort_index() == stored.sort_index()).all()
    top = spark.read.option("header", True).csv(f"{tmp_path}/out/top_csv").toPandas()
    assert list(top.columns) == ["user", "item", "score", "rank"] and (top.groupby("user").size() == 5).all()
