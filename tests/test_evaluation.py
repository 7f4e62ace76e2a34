"""Metrics and indicator features on small worked examples."""

from __future__ import annotations

import pytest

from nextbasket.operators import features

# Made-up truth and rankings: user -> true items, and best-first predictions.
TRUTH = {0: [3], 1: [2, 3, 4], 2: [0], 3: []}
PREDICTIONS = {0: [3, 0, 1, 2, 4], 1: [0, 2, 1, 3, 4], 2: [], 3: [1, 0, 2, 3, 4]}
EXPECTED = {
    1: dict(tp=1, fp=2, fn=4, tn=28, precision=0.25, recall=0.25, fpr=0.064706, global_precision=1 / 3,
            global_recall=0.2, global_fpr=0.066667, tn_std=13, fpr_std=0.175, global_fpr_std=0.133333),
    2: dict(tp=2, fp=4, fn=3, tn=36, precision=0.25, recall=0.333333, fpr=0.092484, global_precision=1 / 3,
            global_recall=0.4, global_fpr=0.1, tn_std=11, fpr_std=0.2875, global_fpr_std=0.266667),
    3: dict(tp=2, fp=7, fn=3, tn=48, precision=0.166667, recall=0.333333, fpr=0.108442,
            global_precision=0.222222, global_recall=0.4, global_fpr=0.127273, tn_std=8, fpr_std=0.525,
            global_fpr_std=0.466667),
}


def test_indicators_follow_the_net_and_the_line_rules(spark):
    # Made-up lines of one user: a bought twice, b bought and returned, c free.
    tx = spark.createDataFrame([("u", "a", 2.0), ("u", "a", 3.0), ("u", "b", 4.0), ("u", "b", -4.0),
                                ("u", "c", 0.0)], "user_key string, item_key string, amount double")
    catalog = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2), ("d", 3)], "item_key string, item_id int")
    got = {r.item_key: (r.bought, r.bought_any_line) for r in features.user_item_binary(tx, catalog).collect()}
    assert got == {"a": (True, True), "b": (False, True), "c": (False, False), "d": (False, False)}
    counts = {r.item_key: r.n_lines for r in features.interaction_counts(tx).collect()}
    assert counts == {"a": 2, "b": 2, "c": 1}


def test_naive_bayes_worked_example(spark):
    from nextbasket.operators import naive_bayes
    # Made-up examples: user -> (items bought before the last session, items in it).
    examples = {"a": ({0, 1}, {0}), "b": ({0}, {0, 1}), "c": ({1, 2}, {1}), "d": ({2}, {0})}
    rows = [(u, i, i in h, i in last) for u, (h, last) in examples.items() for i in range(3)]
    sets = spark.createDataFrame(rows, "user_key string, item_key long, in_history boolean, in_last boolean")
    catalog = spark.createDataFrame([(i, i) for i in range(3)], "item_key long, item_id int")
    model = naive_bayes.fit(sets, catalog)
    feats = spark.createDataFrame([(u, i) for u, (h, _) in examples.items() for i in h],
                                  "user_key string, item_key long")
    users = spark.createDataFrame([(u,) for u in examples], "user_key string")
    got = {(r.user_key, r.item_key): r.score for r in naive_bayes.score(model, users, feats).collect()}
    first = {"a": 0.853630, "b": 0.945934, "c": 0.393204, "d": 0.660326}
    for u, value in first.items():
        assert got[(u, 0)] == pytest.approx(value, abs=1e-6)
        assert got[(u, 1)] == pytest.approx(0.5, abs=1e-9)
        assert got[(u, 2)] == 0.0
