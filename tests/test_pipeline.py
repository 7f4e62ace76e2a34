"""The Naive Bayes recommender as a pipeline stage gives the job's top 5."""

from __future__ import annotations

from pyspark.ml import Pipeline

from nextbasket.operators.pipeline import NaiveBayesRecommender
from nextbasket.plans import common, naive_bayes


def test_pipeline_stage_matches_job(spark, sf001):
    tx = common.purchases(spark, sf001)
    model = Pipeline(stages=[NaiveBayesRecommender(k=5)]).fit(tx)
    got = {(r.user_key, r["rank"]): (r.item_key, r.score) for r in model.transform(tx).collect()}
    want = {(r.customer_key, r["rank"]): (r.group_id, r.score)
            for r in naive_bayes.nb_score(spark, sf001).where("rank <= 5").collect()}
    assert got == want
