"""Splits on a few receipts of three invented customers."""

from __future__ import annotations

import pytest

from nextbasket.operators import splits

# Invented purchases (customer, item, day) in line order. Ann shops on three days, Bo on two, Cy on one.
ROWS = [("ann", "milk", 3), ("bo", "tea", 4), ("ann", "bread", 5), ("ann", "eggs", 5), ("cy", "milk", 6),
        ("cy", "rice", 6), ("bo", "jam", 8), ("bo", "milk", 8), ("ann", "tea", 9), ("bo", "oil", 8)]


@pytest.fixture
def tx(spark):
    rows = [(u, i, t, 1.0, n) for n, (u, i, t) in enumerate(ROWS)]
    return spark.createDataFrame(rows, "user_key string, item_key string, ts long, amount double, seq long")


def _sides(df):
    out = {}
    for r in df.collect():
        out.setdefault((r.user_key, r.side), set()).add(r.item_key)
    return out


def test_leave_one_out(tx):
    assert _sides(splits.leave_k_out(tx, k=1, min_hist=3)) == {
        ("ann", "history"): {"milk", "bread", "eggs"}, ("ann", "truth"): {"tea"},
        ("bo", "history"): {"tea", "jam", "milk"}, ("bo", "truth"): {"oil"}}


def test_leave_two_out(tx):
    assert _sides(splits.leave_k_out(tx, k=2, min_hist=2)) == {
        ("ann", "history"): {"milk", "bread"}, ("ann", "truth"): {"eggs", "tea"},
        ("bo", "history"): {"tea", "jam"}, ("bo", "truth"): {"milk", "oil"}}


def test_session_holdout(tx):
    assert _sides(splits.session_holdout(tx, min_sessions=1)) == {
        ("ann", "history"): {"milk", "bread", "eggs"}, ("ann", "truth"): {"tea"},
        ("bo", "history"): {"tea"}, ("bo", "truth"): {"jam", "milk", "oil"}}
    assert splits.session_holdout(tx, min_sessions=3).count() == 0


def test_random_holdout_is_disjoint_and_complete(tx):
    out = splits.leave_k_out(tx, k=2, min_hist=1, time_aware=False, seed=7).collect()
    assert sorted(r.seq for r in out) == [n for n, row in enumerate(ROWS) if row[0] != "cy"]
    truth = {}
    for r in out:
        if r.side == "truth":
            truth[r.user_key] = truth.get(r.user_key, 0) + 1
    assert truth == {"ann": 2, "bo": 2}


def test_folds_never_share_a_user(spark):
    # Made-up card numbers in the feed's format.
    users = spark.createDataFrame([(f"LC{n:010d}",) for n in range(500)], "user_key string")
    folds = splits.user_folds(users, n=5, seed=42).collect()
    assert len({r.user_key for r in folds}) == 500
    assert {r.fold for r in folds} <= set(range(5))
    weighted = splits.user_folds(users, n=2, weights=[0.9, 0.1], seed=42).collect()
    share = sum(r.fold == 1 for r in weighted) / 500
    assert 0.05 < share < 0.15
