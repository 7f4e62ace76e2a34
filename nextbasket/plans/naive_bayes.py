"""Naive Bayes jobs: fit, score, export, validate and cross-validate."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbasket.functions.ranking_keys import SCORE_DECIMALS
from nextbasket.operators import backtest, encoding, evaluation, features, naive_bayes, ranking, sparse_bayes, splits
from nextbasket.operators.bounded import sized_broadcast
from nextbasket.plans import common
from nextbasket.sources import csv_files
from nextbasket.sources.storage import materialize, run_folder, write_table

MIN_SESSIONS_FIT = 3
MIN_SESSIONS_VALIDATE = 2


def fit_model(tx: DataFrame, catalog: DataFrame, kind: str = "posterior") -> naive_bayes.NaiveBayesModel:
    """Fit on users with more than three sessions; catalog kept whole."""
    sets = materialize(features.next_session_sets(tx, MIN_SESSIONS_FIT))
    return naive_bayes.fit(sets, catalog, kind=kind).materialize()


def score_users(model: naive_bayes.NaiveBayesModel, tx: DataFrame,
                users: DataFrame | None = None) -> DataFrame:
    """Score every user of ``tx`` (or of ``users``) from their whole history.

    Features follow the scoring rule: an item counts when at least one of
    the user's rows for it has a non-zero amount.
    """
    users = users if users is not None else common.users_of(tx)
    return naive_bayes.score(model, users, features.any_line_bought(tx))


def ranked_scores(scored: DataFrame, k: int | None = None) -> DataFrame:
    return ranking.rank_within(scored, "user_key", "sort_key", "item_key", k=k)


def _report(ranked: DataFrame) -> DataFrame:
    return common.as_customer_group(ranked).select(
        "customer_key", "group_id",
        F.round("score", SCORE_DECIMALS).alias("score"), F.col("rank").cast("int").alias("rank"))


def nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted weight grid over all purchases, one row per target and feature group."""
    tx = common.purchases(spark, data_dir)
    model = fit_model(tx, common.catalog(tx))
    return naive_bayes.fit_output(model).select(
        F.col("target_key").alias("target_group"), F.col("feature_key").alias("feature_group"),
        "n_examples", "n_target", "n_feature", "n_both", "weight", "bias")


def nb_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer against every group, ranked per customer."""
    tx = common.purchases(spark, data_dir)
    model = fit_model(tx, common.catalog(tx))
    return _report(ranked_scores(score_users(model, tx)))


def nb_ratio_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratio form of Naive Bayes (divided by feature marginals), as log scores, ranked per customer."""
    tx = common.purchases(spark, data_dir)
    model = fit_model(tx, common.catalog(tx), kind="ratio")
    ranked = ranked_scores(score_users(model, tx))
    return common.as_customer_group(ranked).select(
        "customer_key", "group_id", F.col("z").alias("log_score"), F.col("rank").cast("int"))


def recommend(model, tx, k: int, exclude_seen: bool = False,
              excluded_items: DataFrame | None = None, users: DataFrame | None = None) -> DataFrame:
    """Top k per user, after the optional exclusions (rank is taken afterwards)."""
    scored = score_users(model, tx, users)
    if exclude_seen:
        scored = ranking.exclude_seen(scored, tx)
    if excluded_items is not None:
        scored = ranking.exclude_items(scored, excluded_items)
    return ranked_scores(scored, k)


def nb_recommend_unseen(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Best k groups never bought before, age-restricted groups excluded."""
    tx = common.purchases(spark, data_dir)
    model = fit_model(tx, common.catalog(tx))
    top = recommend(model, tx, k, exclude_seen=True,
                    excluded_items=common.restricted_groups(spark, data_dir))
    return _report(top)


def exclude_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top k with the age-restricted groups removed before ranking."""
    tx = common.purchases(spark, data_dir)
    model = fit_model(tx, common.catalog(tx))
    top = recommend(model, tx, k, excluded_items=common.restricted_groups(spark, data_dir))
    return _report(top)


def recommend_for_user(spark: SparkSession, data_dir: str, chosen: list[str] | None = None,
                       k: int = 5) -> DataFrame:
    """Top k for chosen customers only; nobody else is scored.

    Without ``chosen``, the customers whose card number ends in 7.
    """
    tx = common.purchases(spark, data_dir)
    model = fit_model(tx, common.catalog(tx))
    if chosen is None:
        users = common.users_of(tx).where(F.col("user_key").endswith("7"))
    else:
        users = spark.createDataFrame([(c,) for c in chosen], "user_key string")
        users = ranking.keep_users(common.users_of(tx), users)
    history = ranking.keep_users(tx, users)
    return _report(recommend(model, history, k, users=users))


def recommend_for_item(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every group, the k customers most likely to buy it next."""
    tx = common.purchases(spark, data_dir)
    model = fit_model(tx, common.catalog(tx))
    scored = score_users(model, tx)
    ranked = ranking.rank_within(scored, "item_key", "sort_key", "user_key", k=k)
    return common.as_customer_group(ranked).select(
        "group_id", F.col("rank").cast("int"), "customer_key",
        F.round("score", SCORE_DECIMALS).alias("score"))


def catalog_coverage(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = (1, 3, 5)) -> DataFrame:
    """Share of the catalog that reaches anyone's top k."""
    tx = common.purchases(spark, data_dir)
    catalog = common.catalog(tx)
    model = fit_model(tx, catalog)
    ranked = ranked_scores(score_users(model, tx), max(ks))
    return evaluation.catalog_coverage(ranked, catalog.count(), list(ks))


def decode_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Encoded top-k rows mapped back to raw customer keys and group codes."""
    tx = common.purchases(spark, data_dir)
    users = materialize(encoding.user_dictionary(tx))
    items = common.catalog(tx)
    model = fit_model(tx, items)
    top = ranked_scores(score_users(model, tx), k)
    encoded = encoding.encode(top.select("user_key", "item_key", "score", "rank"), users, items)
    encoded = encoded.withColumn("score", F.round("score", SCORE_DECIMALS))
    decoded = encoding.decode(encoded, users, items)
    codes = common.read_groups(spark, data_dir).select(
        F.col("group_id").alias("item_key"), "group_code")
    out = decoded.join(F.broadcast(codes), "item_key", "left")
    return common.as_customer_group(out).select(
        "customer_key", "group_id", "group_code", "score", F.col("rank").cast("int"))


def hidden_sessions(tx: DataFrame) -> DataFrame:
    """The last session and the earlier ones of every user who can be tested, summed per item and stored once."""
    return materialize(splits.session_holdout(tx, MIN_SESSIONS_VALIDATE).select("user_key", "item_key", "side", "amount"))


def score_hidden(model, split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(truth, scores)`` of the users of :func:`hidden_sessions`, scored from their earlier sessions."""
    truth = split.where(F.col("side") == splits.TRUTH).select("user_key", "item_key")
    history = split.where(F.col("side") == splits.HISTORY)
    return truth, naive_bayes.score(model, split.select("user_key").distinct(), features.net_bought(history))


def holdout_evaluation(model, split: DataFrame, universe: int,
                       ks: list[int] | None = None, tie_keys: DataFrame | None = None) -> DataFrame:
    """Score the users of :func:`hidden_sessions` from their earlier sessions and measure against the last.

    ``tie_keys``: ``(item_key, _raw)`` when ranking ties must follow another
    key than ``item_key`` (the raw key of an encoded item).
    """
    truth, scored = score_hidden(model, split)
    if tie_keys is None:
        ranked = ranked_scores(scored)
    else:
        ranked = ranking.rank_within(scored.join(F.broadcast(tie_keys), "item_key"), "user_key", "sort_key", "_raw")
    return evaluation.metrics_by_k(truth, ranked, universe, ks)


def train_test(tx: DataFrame, split: float = 0.1, seed: int = 42):
    """Rows of the training and of the test customers; a row's side follows from its own key, without a join."""
    sides = splits.train_test_split(tx, split=split, seed=seed)
    return sides.where(F.col("side") == "train").drop("side"), sides.where(F.col("side") == "test").drop("side")


METRIC_COLUMNS = ["k", "tp", "fp", "fn", "tn", "tn_std", "precision", "recall", "fpr",
                  "global_precision", "global_recall", "global_fpr", "fpr_std", "global_fpr_std"]


def nb_validate_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on training customers, validate on the held-out last sessions of test customers."""
    tx = common.purchases(spark, data_dir)
    catalog = common.catalog(tx)
    train, test = train_test(tx)
    model = fit_model(train, catalog)
    metrics = holdout_evaluation(model, hidden_sessions(test), catalog.count()).select(*METRIC_COLUMNS)
    out_dir = out_dir or run_folder(spark, "nb_validate_holdout")
    return write_table(metrics.coalesce(1), f"{out_dir}/metrics")


def nb_cross_validate(spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = 42) -> DataFrame:
    """Five customer folds: fit on four, validate on the fifth, for k 1..10.

    What a customer adds to a fit or a validation does not depend on the fold,
    so both are worked out once for all folds.
    """
    tx = common.purchases(spark, data_dir)
    catalog = common.catalog(tx)
    n_catalog = catalog.count()
    sets = splits.user_folds(materialize(features.next_session_sets(tx, MIN_SESSIONS_FIT)), n=n_folds, seed=seed)
    tests = splits.user_folds(hidden_sessions(tx), n=n_folds, seed=seed)

    def validate(f: int) -> DataFrame:
        model = naive_bayes.fit(sets.where(F.col("fold") != f).drop("fold"), catalog).materialize()
        metrics = holdout_evaluation(model, tests.where(F.col("fold") == f).drop("fold"), n_catalog)
        return materialize(metrics.select(F.lit(f).alias("fold"), "k", "precision", "recall",
                                          "global_precision", "global_recall", "n_users"))

    # Folds do not depend on each other; a few are fitted at once.
    with ThreadPoolExecutor(max_workers=3) as pool:
        results = list(pool.map(validate, range(n_folds)))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def nb_recommend_skus(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5) -> DataFrame:
    """Every customer's k most probable SKUs, for assortments of any size; the model and a CSV are stored."""
    out_dir = out_dir or run_folder(spark, "nb_recommend_skus")
    tx = write_table(common.sku_transactions(spark, data_dir), f"{out_dir}/purchases")
    sets = materialize(features.next_session_sets(tx, MIN_SESSIONS_FIT))
    sparse_bayes.save(sparse_bayes.fit(sets, tx.select("item_key").distinct()), f"{out_dir}/model")
    model = sparse_bayes.load(spark, f"{out_dir}/model")
    top = sparse_bayes.recommend(model, common.users_of(tx), features.any_line_bought(tx), k, decimals=6)
    top = write_table(top.select(F.col("user_key").alias("customer_key"), "rank", F.col("item_key").alias("sku_id"),
                                 F.col("z").alias("log_odds"), F.round("score", SCORE_DECIMALS).alias("score")), f"{out_dir}/top")
    csv_files.write_recommendations(top.select("customer_key", "sku_id", "score", "rank"), f"{out_dir}/top_csv")
    return top


def nb_backtest_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each month, fit on everything before it and predict the first sessions in it; metrics for k 1..10."""
    out_dir = out_dir or run_folder(spark, "nb_backtest_by_month")
    tx = common.purchases(spark, data_dir)
    months = backtest.month_starts(tx)
    states = backtest.monthly_states(tx, months)
    items = write_table(states.items, f"{out_dir}/states", partition_by=["month"])
    truth = write_table(states.truth, f"{out_dir}/truth", partition_by=["month"])

    def predict(month) -> tuple | None:
        known, next_items = (t.where(F.col("month") == F.lit(month)).drop("month") for t in (items, truth))
        sets = known.where("is_example").select("user_key", "item_key", "in_history", "in_last")
        if sets.isEmpty() or next_items.isEmpty():
            return None
        model = sparse_bayes.fit(sets, known)
        top = sparse_bayes.recommend(model, next_items.select("user_key"), known.where("bought"), 10)
        write_table(top, f"{out_dir}/top/month={month}")
        return month, model.n_examples

    # Months do not depend on each other; a few are fitted at once.
    with ThreadPoolExecutor(max_workers=4) as pool:
        fitted = [f for f in pool.map(predict, months) if f]
    sizes = spark.createDataFrame(fitted, "month date, n_examples long")
    if not fitted:
        ranked = truth.select("month", "user_key", "item_key", F.lit(1).alias("rank")).where("false")
    else:
        ranked = spark.read.parquet(f"{out_dir}/top")
    metrics = evaluation.metrics_by_k(truth.join(F.broadcast(sizes), "month", "left_semi"), ranked, 0, group=["month"])
    return write_table(metrics.join(F.broadcast(sizes), "month").select(
        F.col("month").cast("date"), F.col("k").cast("int"), "n_examples", "n_users", "tp", "fp", "fn", "precision", "recall",
        "global_precision", "global_recall").coalesce(1), f"{out_dir}/metrics")


def score_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss and RMSE of held-out purchase probabilities over the whole catalog."""
    tx = common.purchases(spark, data_dir)
    catalog = common.catalog(tx)
    train, test = train_test(tx)
    model = fit_model(train, catalog)
    truth, scored = score_hidden(model, hidden_sessions(test))
    return evaluation.score_loss(scored, truth)


def nb_recommend_top5(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      k: int = 5, split: float = 0.1, seed: int = 42) -> DataFrame:
    """The flagship job: from the raw feed to every customer's k best groups.

    Steps: read the feed with its schema; keep the valid distinct lines;
    number customers and groups densely; split customers by seeded hash;
    fit on the training customers (catalog kept whole); validate on the test
    customers and store metrics for k 1..10; score every customer from their
    whole history; export the top k as CSV with header user,item,score,rank.
    Models work on the dense ids; ranks break ties by the raw group id.
    """
    out_dir = out_dir or run_folder(spark, "nb_recommend_top5")
    tx_raw = common.staged_purchases(spark, data_dir, out_dir)
    users = write_table(encoding.user_dictionary(tx_raw), f"{out_dir}/user_dictionary")
    items = write_table(encoding.item_dictionary(tx_raw), f"{out_dir}/item_dictionary")
    encoded = write_table(encoding.encode(tx_raw, users, items), f"{out_dir}/encoded")
    tx = encoded.withColumnRenamed("user_id", "user_key").withColumnRenamed("item_id", "item_key")
    catalog = items.select(F.col("item_id").alias("item_key"), "item_id")
    raw_items = F.broadcast(items.select(F.col("item_id").alias("item_key"), F.col("item_key").alias("_raw")))
    train, test = train_test_by_key(tx, users, split, seed)
    model = fit_model(train, catalog)
    metrics = holdout_evaluation(model, hidden_sessions(test), items.count(), tie_keys=raw_items).select(*METRIC_COLUMNS)
    write_table(metrics.coalesce(1), f"{out_dir}/metrics")
    scored = score_users(model, tx).join(raw_items, "item_key")
    top = ranking.rank_within(scored, "user_key", "sort_key", "_raw", k=k)
    top = top.select(F.col("user_key").alias("user_id"), F.col("item_key").alias("item_id"),
                     F.round("score", SCORE_DECIMALS).alias("score"), F.col("rank").cast("int"))
    decoded = encoding.decode(top, users, items)
    result = write_table(common.as_customer_group(decoded), f"{out_dir}/top")
    csv_files.write_recommendations(
        result.select("customer_key", "group_id", "score", "rank"), f"{out_dir}/top_csv")
    return result.select("customer_key", "group_id", "score", "rank")


def train_test_by_key(tx: DataFrame, users: DataFrame, split: float, seed: int):
    """Split encoded transactions by the seeded hash of the raw customer key."""
    sides = splits.train_test_split(users, split=split, seed=seed) \
        .select(F.col("user_id").alias("user_key"), "side")
    sided = tx.join(sized_broadcast(sides, encoding.BROADCAST_USERS), "user_key")
    return tuple(sided.where(F.col("side") == side).drop("side") for side in ("train", "test"))
