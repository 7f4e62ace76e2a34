"""Logistic classifiers against an independent Newton solve of the same objective."""

from __future__ import annotations

import numpy as np

from nextbasket.plans import classifiers, common, preparation


def newton_logistic(x: np.ndarray, y: np.ndarray, lam: float) -> np.ndarray:
    """Minimize mean log-loss + lam/2 |w|^2 (intercept unpenalized); returns probabilities."""
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(d + 1)
    pen = np.full(d + 1, lam)
    pen[-1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) / n + pen * w
        hess = (xb.T * (p * (1 - p))) @ xb / n + np.diag(pen) + 1e-12 * np.eye(d + 1)
        w -= np.linalg.solve(hess, grad)
    return 1 / (1 + np.exp(-xb @ w))


def test_classifier_score_matches_newton(spark, sf01):
    got = classifiers.classifier_score(spark, sf01).toPandas().set_index("customer_key")
    ex = preparation.next_session_examples(spark, sf01).toPandas()
    counts = ex[ex.label].groupby("group_id").size()
    target = sorted(counts[counts == counts.max()].index)[0]
    groups = sorted(ex.group_id.unique())
    users = sorted(ex.customer_key.unique())
    feat = ex.pivot(index="customer_key", columns="group_id", values="feature").loc[users, groups]
    y = ex[ex.group_id == target].set_index("customer_key").loc[users, "label"].astype(float).to_numpy()
    want = newton_logistic(feat.astype(float).to_numpy(), y, 0.01)
    assert np.allclose(got.loc[users, "label"].to_numpy(), y)
    assert np.allclose(got.loc[users, "probability"].to_numpy(), want, rtol=1e-3)


def test_per_item_ranks_are_dense_per_customer(spark, sf001):
    out = classifiers.per_item_classifiers(spark, sf001).toPandas()
    n_targets = out.group_id.nunique()
    assert n_targets > 0
    assert out.groupby("customer_key")["rank"].apply(lambda r: sorted(r) == list(range(1, n_targets + 1))).all()
    assert ((out.probability >= 0) & (out.probability <= 1)).all()
    assert set(out.customer_key) == {r.user_key for r in common.users_of(common.purchases(spark, sf001)).collect()}
