"""Fitted pipelines give the same rows after they were stored and loaded in a new session."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel

from nextbasket.operators import pipeline

# Made-up purchases: two groups of customers with their own items.
ROWS = [(f"u{u}", 10 * (u % 2) + (u + s + i) % 5, s, 1.0, 100 * u + 10 * s + i) for u in range(12) for s in range(5) for i in range(2)]


def _stored_and_loaded(spark, stages, path):
    tx = spark.createDataFrame(ROWS, "user_key string, item_key long, ts int, amount double, seq long")
    new = spark.createDataFrame([("new", 11, 1, 1.0, -1), ("new", 12, 2, 1.0, -2), ("new", 99, 2, 1.0, -3)], tx.schema)
    model = Pipeline(stages=stages).fit(tx)
    model.write().overwrite().save(path)
    loaded = PipelineModel.read().session(spark.newSession()).load(path)
    rows = [sorted(map(tuple, m.transform(tx.union(new)).collect())) for m in (model, loaded)]
    assert rows[0] == rows[1] and rows[0]
    return loaded, loaded.transform(new).collect()


def test_factorization_recommender(spark, tmp_path):
    stages = [pipeline.LineCounts(), pipeline.FactorizationRecommender(k=3, factors=2, iterations=5)]
    loaded, new = _stored_and_loaded(spark, stages, f"{tmp_path}/als")
    assert loaded.stages[1].getOrDefault("factors") == 2
    # The new customer bought from the second group, and an item that the model does not know.
    assert len(new) == 3 and all(10 <= r.item_key < 15 for r in new)


def test_naive_bayes_recommender(spark, tmp_path):
    _, new = _stored_and_loaded(spark, [pipeline.NaiveBayesRecommender(k=2)], f"{tmp_path}/bayes")
    assert len(new) == 2
