"""Each job against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from nextbasket.plans import (content, evaluation, factorization, files, naive_bayes, preparation,
                             reference_sql, visits)
from tests.conftest import assert_same_rows

JOBS = {
    "ingest_receipt_lines": (preparation.ingest_receipt_lines, ["line_id"]),
    "build_user_dictionary": (preparation.build_user_dictionary, ["customer_key"]),
    "build_item_dictionary": (preparation.build_item_dictionary, ["group_id"]),
    "encode_interactions": (preparation.encode_interactions, ["seq"]),
    "restrict_users": (preparation.restrict_users, ["customer_key"]),
    "filter_min_history": (preparation.filter_min_history, ["customer_key"]),
    "leave_k_out_time": (preparation.leave_k_out_time, ["line_id"]),
    "leave_k_out_random": (preparation.leave_k_out_random, ["line_id"]),
    "session_index": (preparation.session_index, ["customer_key", "ts"]),
    "aggregate_user_item": (preparation.aggregate_user_item, ["customer_key", "group_id"]),
    "session_holdout": (preparation.session_holdout, ["customer_key", "group_id", "side"]),
    "user_folds": (preparation.user_folds, ["customer_key"]),
    "train_test_split": (preparation.train_test_split, ["customer_key"]),
    "user_item_binary": (preparation.user_item_binary, ["customer_key", "group_id"]),
    "user_item_pivot": (preparation.user_item_pivot, ["customer_key"]),
    "top_items": (preparation.top_items, ["customer_key", "ts", "department"]),
    "next_session_examples": (preparation.next_session_examples, ["customer_key", "group_id"]),
    "interaction_counts": (preparation.interaction_counts, ["group_id", "customer_key"]),
    "rank_scores": (preparation.rank_scores, ["customer_key", "group_id"]),
    "exclude_seen": (preparation.exclude_seen, ["customer_key", "rank"]),
    "item_universe": (evaluation.item_universe, None),
    "match_predictions": (evaluation.match_predictions, ["customer_key", "group_id"]),
    "user_metrics": (evaluation.user_metrics, ["customer_key"]),
    "usage_metrics": (evaluation.usage_metrics, None),
    "metrics_by_k": (evaluation.metrics_by_k, ["k"]),
    "nb_fit": (naive_bayes.nb_fit, ["target_group", "feature_group"]),
    "nb_score": (naive_bayes.nb_score, ["customer_key", "group_id"]),
    "nb_ratio_score": (naive_bayes.nb_ratio_score, ["customer_key", "group_id"]),
    "nb_recommend_unseen": (naive_bayes.nb_recommend_unseen, ["customer_key", "rank"]),
    "exclude_items": (naive_bayes.exclude_items, ["customer_key", "rank"]),
    "recommend_for_user": (naive_bayes.recommend_for_user, ["customer_key", "rank"]),
    "recommend_for_item": (naive_bayes.recommend_for_item, ["group_id", "rank"]),
    "catalog_coverage": (naive_bayes.catalog_coverage, ["k"]),
    "nb_validate_holdout": (naive_bayes.nb_validate_holdout, ["k"]),
    "spend_tfidf": (content.spend_tfidf, ["customer_key", "group_id"]),
    "normalize_weights": (content.normalize_weights, ["customer_key", "group_id"]),
    "basket_vectors": (content.basket_vectors, ["customer_key"]),
    "content_recommend": (content.content_recommend, ["customer_key", "rank"]),
    "content_validate_holdout": (content.content_validate_holdout, ["k"]),
    "similar_items": (content.similar_items, ["group_id", "rank"]),
    "item_one_hot": (content.item_one_hot, ["group_id"]),
    "content_one_hot_recommend": (content.content_one_hot_recommend, ["customer_key", "rank"]),
    "als_score_all": (factorization.als_score_all, ["customer_key", "group_id"]),
    "als_top_n": (factorization.als_top_n, ["customer_key", "rank"]),
    "activity_grid": (visits.activity_grid, ["customer_key"]),
    "visit_examples": (visits.visit_examples, ["customer_key"]),
    "binary_metrics": (visits.binary_metrics, ["segment"]),
    "nb_model_roundtrip": (files.nb_model_roundtrip, ["customer_key", "rank"]),
    "scan_partition": (files.scan_partition, ["line_id"]),
    "nb_recommend_top5": (naive_bayes.nb_recommend_top5, ["customer_key", "rank"]),
    "score_loss": (naive_bayes.score_loss, None),
}

# Jobs not compared on the odd table copy, and why:
# - nb_ratio_score: one customer's log score lies within 1e-12 of a 9-decimal
#   rounding boundary, so its rank depends on the order of a 300-term sum.
ODD_SKIP = {"nb_ratio_score"}


def test_every_reference_query_has_a_job():
    assert set(reference_sql.QUERIES) == set(JOBS)


def test_cross_validation_matches_reference_sql(spark, sf01, duck01):
    actual = naive_bayes.nb_cross_validate(spark, sf01).toPandas()
    expected = duck01.execute(reference_sql.cross_validation()).df()
    expected["n_users"] = expected["n_users"].astype("int64")
    assert_same_rows(actual, expected, ["fold", "k"], rel=1e-7, abs_tol=1e-9)


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return f"{data_root}/odd"
