"""Reference SQL of the queries whose result plain SQL can state.

Each file in ``sql/`` computes one query's result over the raw tables
(registered as views under their own names) in a single SQL statement. The
tests run these statements in DuckDB and compare them with the Spark jobs.
Shared steps are kept once as fragments and spliced in by placeholder:

- ``__PURCHASES__``: the clean purchase lines (``purchases.sql``);
- ``__NB_WEIGHTS__`` / ``__NB_SCORES__``: Naive Bayes fit and scores;
- ``__POPULARITY_HOLDOUT__``: the popularity baseline's truth and predictions;
- ``__METRICS__``: top-k evaluation for k = 1..10;
- ``__CONTENT_WEIGHTS__`` / ``__BASKETS__``: spend TF-IDF weights and basket vectors;
- ``__MEAN_FACTOR_SCORES__``: dot products with mean-of-vectors customer factors;
- ``__VISIT_EXAMPLES__``: the visit-prediction grids, segments and labels.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

FRAGMENTS = {
    "__NB_WEIGHTS__": "nb_weights",
    "__NB_SCORES__": "nb_scores",
    "__POPULARITY_HOLDOUT__": "popularity_holdout",
    "__METRICS__": "metrics_by_k_fragment",
    "__CONTENT_WEIGHTS__": "content_weights",
    "__BASKETS__": "basket_vectors_fragment",
    "__MEAN_FACTOR_SCORES__": "mean_factor_scores",
    "__VISIT_EXAMPLES__": "visit_examples_fragment",
    "__PURCHASES__": "purchases",
}

# Query name -> SQL file, for queries whose file name differs from the query.
QUERY_FILES: dict[str, str] = {}

QUERIES = [
    "ingest_receipt_lines", "build_user_dictionary", "build_item_dictionary",
    "encode_interactions", "restrict_users", "filter_min_history", "leave_k_out_time",
    "leave_k_out_random", "session_index", "aggregate_user_item", "session_holdout",
    "user_folds", "train_test_split", "user_item_binary", "user_item_pivot", "top_items",
    "next_session_examples", "interaction_counts", "rank_scores", "exclude_seen",
    "item_universe", "match_predictions", "user_metrics", "usage_metrics", "metrics_by_k",
    "nb_fit", "nb_score", "nb_ratio_score", "nb_recommend_unseen", "exclude_items",
    "recommend_for_user", "recommend_for_item", "catalog_coverage", "nb_validate_holdout",
    "spend_tfidf", "normalize_weights", "basket_vectors", "content_recommend", "similar_items",
    "item_one_hot", "content_one_hot_recommend", "als_score_all", "als_top_n",
    "activity_grid", "visit_examples", "binary_metrics", "nb_model_roundtrip", "scan_partition",
    "nb_recommend_top5", "score_loss", "content_validate_holdout",
]


def _body(name: str) -> str:
    """A file's statement without its leading comment lines."""
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--")).strip()


def render(name: str) -> str:
    """The full statement of ``name`` with every fragment spliced in."""
    return render_text(_body(QUERY_FILES.get(name, name)))


def render_text(sql: str) -> str:
    """Splice every fragment into a statement's text."""
    changed = True
    while changed:
        changed = False
        for placeholder, fragment in FRAGMENTS.items():
            if placeholder in sql:
                sql = sql.replace(placeholder, _body(fragment))
                changed = True
    return sql


N_FOLDS = 5


def cross_validation() -> str:
    """All folds of the cross-validation, one fold statement per fold, stacked."""
    folds = [render("nb_cross_validate_fold").replace("__FOLD__", str(f)) for f in range(N_FOLDS)]
    return "\nUNION ALL\n".join(f"SELECT * FROM ({sql})" for sql in folds)


def all_queries() -> dict[str, str]:
    out = {name: render(name) for name in QUERIES}
    out["nb_cross_validate"] = cross_validation()
    return out
