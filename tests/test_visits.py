"""Visit job: fixed counts per segment, stored models, resume from stored weights."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import functions as F

from nextbasket.operators import visits
from nextbasket.plans import visits as visit_jobs


def test_job_and_resume(spark, sf01, tmp_path):
    out = str(tmp_path / "visits")
    metrics = visit_jobs.visit_prediction_job(spark, sf01, out).toPandas().set_index("segment")
    ex = visit_jobs.visit_examples(spark, sf01).toPandas()
    for seg, rows in ex.groupby("segment"):
        assert metrics.loc[seg, "n_train"] == (rows.split == "train").sum()
        assert metrics.loc[seg, "n_test"] == (rows.split == "test").sum()
        assert metrics.loc[seg, "n_test_positive"] == ((rows.split == "test") & (rows.label == 1.0)).sum()
    stored = {s: MultilayerPerceptronClassificationModel.load(f"{out}/models/{s}") for s in visits.SEGMENTS}
    examples = spark.read.parquet(f"{out}/examples")
    for seg, model in stored.items():
        test = examples.where((F.col("segment") == seg) & (F.col("split") == "test"))
        before = visits.probability(model, test).select("probability").toPandas().probability
        again = visits.probability(MultilayerPerceptronClassificationModel.load(f"{out}/models/{seg}"), test)
        assert np.allclose(before, again.select("probability").toPandas().probability)
        mlp = visits.perceptron(initial_weights=model.weights)
        assert np.allclose(mlp.getInitialWeights().toArray(), model.weights.toArray())
    resumed = visit_jobs.visit_prediction_resume(spark, sf01, out).toPandas()
    assert len(resumed) == (ex.split == "test").sum()
    assert resumed.probability.between(0, 1).all()
    assert set(resumed.segment) <= set(visits.SEGMENTS)


def test_segments_without_a_model_keep_their_test_rows(spark, tmp_path):
    # Invented customers: all regular ones came back, and no irregular one was there to learn from.
    rows = [("a", "regular", 9, 1.0, "train", [0.0]), ("b", "regular", 9, 0.0, "test", [0.0]), ("c", "irregular", 1, 1.0, "test", [0.0])]
    spark.createDataFrame(rows, "user_key string, segment string, active_days int, label double, split string, features array<double>") \
        .write.parquet(f"{tmp_path}/examples")
    found = {r.customer_key: r.probability for r in visit_jobs.resume(spark, str(tmp_path)).collect()}
    assert found == {"b": 1.0, "c": 0.5}
    assert {r.segment: r.accuracy for r in spark.read.parquet(f"{tmp_path}/metrics").collect()} == {"regular": 0.0, "irregular": 1.0}


def test_grid_reads_nothing_at_or_after_cutoff(spark):
    import datetime as dt
    tx = spark.createDataFrame(
        [("a", 3, dt.datetime(2025, 11, 30, 23, 59, 59), 2.0),
         ("a", 3, dt.datetime(2025, 12, 1, 0, 0, 0), 100.0),
         ("a", 33, dt.datetime(2025, 11, 3, 0, 0, 0), -1.5),
         ("b", 1, dt.datetime(2025, 11, 2, 23, 59, 59), 5.0)],
        "user_key string, item_key long, ts timestamp_ntz, amount double")
    rows = {r.user_key: r.features for r in visits.activity_grid(tx, dt.datetime(2025, 12, 1)).collect()}
    assert set(rows) == {"a"}
    grid = rows["a"]
    assert len(grid) == 840 and grid[27 * 30 + 3] == 2.0 and grid[3] == -1.5 and sum(grid) == 0.5


def test_auc_counts_every_pair_of_exact_scores(spark):
    # Scores that differ by less than a millionth still rank; many ranges share one segment.
    rng = np.random.default_rng(5)
    rows = [("a", float(rng.integers(0, 2)), 0.5 + int(rng.integers(0, 300)) * 1e-9) for _ in range(600)]
    rows += [("b", 1.0, 0.1), ("b", 1.0, 0.2), ("c", 1.0, 0.3), ("c", 0.0, 0.3)]
    found = {r.segment: r.auc for r in visits.rank_sum_auc(spark.createDataFrame(rows, "segment string, label double, score double")).collect()}
    pos, neg = (np.array([s for g, l, s in rows if g == "a" and l == label]) for label in (1.0, 0.0))
    wins = (pos[:, None] > neg).mean() + 0.5 * (pos[:, None] == neg).mean()
    assert abs(found["a"] - wins) < 1e-12 and found["b"] is None and found["c"] == 0.5


def test_examples_of_several_cutoffs_equal_those_of_each(spark, sf01):
    import datetime as dt
    cutoffs = [visit_jobs.CUTOFF - dt.timedelta(days=28 * i) for i in range(3)]
    tx = visit_jobs.common.purchases(spark, sf01)
    together = visits.visit_examples_at(tx, cutoffs).toPandas()
    for cutoff in cutoffs:
        alone = visits.visit_examples(tx, cutoff).toPandas().sort_values("user_key")
        rows = together[together.cutoff == cutoff].sort_values("user_key")
        for c in ["user_key", "segment", "active_days", "label"]:
            assert rows[c].tolist() == alone[c].tolist()
        assert np.array_equal(np.stack(rows.features), np.stack(alone.features))


def test_backtest_is_close_to_counting_active_days(spark, sf01, tmp_path):
    metrics = visit_jobs.visit_backtest(spark, sf01, str(tmp_path / "backtest")).toPandas()
    print(metrics)
    latest = visit_jobs.visit_examples(spark, sf01).toPandas()
    for row in metrics.itertuples():
        test = latest[latest.segment == row.segment]
        assert (row.n_test, row.n_test_positive) == (len(test), (test.label == 1.0).sum()) and row.n_train > row.n_test
        if min(row.n_test_positive, row.n_test - row.n_test_positive) >= 100:
            assert row.gap >= -0.1
    assert set(metrics.segment) == set(latest.segment)
