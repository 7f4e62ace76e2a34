"""The paths taken for large inputs give the same results as the small-input paths."""

from __future__ import annotations

from nextbasket.operators import encoding
from nextbasket.plans import common


def test_distributed_numbering_matches(spark, sf01, monkeypatch):
    tx = common.purchases(spark, sf01)
    small = {r.user_key: r.user_id for r in encoding.user_dictionary(tx).collect()}
    monkeypatch.setattr(encoding, "SMALL_DICTIONARY", 0)
    large = {r.user_key: r.user_id for r in encoding.user_dictionary(tx).collect()}
    assert small == large
    assert sorted(large.values()) == list(range(len(large)))


def test_naive_bayes_row_join_path_matches_array_path(spark, sf001, monkeypatch):
    from nextbasket.operators import naive_bayes
    from nextbasket.plans import naive_bayes as nb_jobs
    dense = {(r.customer_key, r.group_id): (r.score, r["rank"]) for r in nb_jobs.nb_score(spark, sf001).collect()}
    monkeypatch.setattr(naive_bayes, "MAX_DENSE_WEIGHTS", 0)
    rows = {(r.customer_key, r.group_id): (r.score, r["rank"]) for r in nb_jobs.nb_score(spark, sf001).collect()}
    assert dense == rows


def test_splits_do_not_depend_on_who_is_broadcast(spark, sf001, monkeypatch):
    from nextbasket.operators import splits
    tx = common.purchases(spark, sf001)
    results = []
    for n in (1000, 1):
        monkeypatch.setattr(splits, "BUSIEST_USERS", n)
        results.append([sorted(map(repr, df.collect())) for df in (splits.last_session_split(tx), splits.leave_k_out(tx, k=2))])
    assert results[0] == results[1] and all(results[0])


def test_splits_of_too_many_users_to_broadcast_match(spark, sf001, monkeypatch):
    from nextbasket.operators import splits
    tx = common.purchases(spark, sf001)
    results = []
    for users, busiest in ((500_000, 1000), (0, 1000), (0, 1)):
        monkeypatch.setattr(splits, "BROADCAST_USERS", users)
        monkeypatch.setattr(splits, "BUSIEST_USERS", busiest)
        results.append([sorted(map(repr, df.collect())) for df in (splits.last_session_split(tx), splits.leave_k_out(tx, k=2))])
    assert results[0] == results[1] == results[2] and all(results[0])


def test_stored_rows_take_little_space(spark, tmp_path):
    from nextbasket.sources.storage import OUTPUT_CONF, materialize
    spark.conf.set(OUTPUT_CONF, str(tmp_path))
    try:
        rows = materialize(spark.range(100_000).selectExpr("id % 10 AS item_key", "'customer' AS user_key"))
    finally:
        spark.conf.unset(OUTPUT_CONF)
    assert rows.count() == 100_000
    assert 0 < sum(f.stat().st_size for f in tmp_path.rglob("*") if f.is_file()) < 200_000


def test_scores_are_not_shuffled_again_to_be_filtered_and_ranked(spark, sf001):
    from nextbasket.plans import naive_bayes as nb_jobs
    tx = common.purchases(spark, sf001)
    top = nb_jobs.recommend(nb_jobs.fit_model(tx, common.catalog(tx)), tx, 3, exclude_seen=True)
    plan = top._jdf.queryExecution().executedPlan().toString()
    after_scoring = plan[:plan.index("posexplode")].count("Exchange hashpartitioning")
    seen = 2  # the items a customer has bought, gathered by customer on their own side of the join
    assert after_scoring <= seen and "hashpartitioning(user_key#" in plan
