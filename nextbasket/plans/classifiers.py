"""Per-group logistic classifiers on next-session examples."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbasket.functions.hashing import seeded_unit_hash
from nextbasket.functions.ranking_keys import SCORE_DECIMALS, rank_key
from nextbasket.operators import classifiers, features, linear_classifiers as linear, naive_bayes, ranking
from nextbasket.plans import common
from nextbasket.sources import csv_files
from nextbasket.sources.storage import materialize, run_folder, write_table

MIN_SESSIONS_FIT = 3
PENALTIES = (0.01, 0.1, 1.0)
CANDIDATES = ("naive_bayes", *(f"logistic_{p:g}" for p in PENALTIES))
# Weights fitted at once; larger catalogs are worked through in parts.
MOST_WEIGHTS = 4_000_000


def _examples(tx: DataFrame, catalog: DataFrame):
    """Example users' feature vectors and their true next-session pairs."""
    sets = materialize(features.next_session_sets(tx, MIN_SESSIONS_FIT))
    users = sets.select("user_key").distinct()
    vectors = materialize(classifiers.feature_vectors(
        sets.where("in_history").select("user_key", "item_key"), catalog, users))
    labels = sets.where("in_last").select("user_key", "item_key")
    return vectors, labels


def classifier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model for the group most often in the last session; each example's probability."""
    tx = common.purchases(spark, data_dir)
    catalog = common.catalog(tx)
    vectors, labels = _examples(tx, catalog)
    best = labels.groupBy("item_key").agg(F.count(F.lit(1)).alias("_n")) \
        .orderBy(F.col("_n").desc(), F.col("item_key").asc()).first()["item_key"]
    positives = labels.where(F.col("item_key") == F.lit(best)).select("user_key", F.lit(1.0).alias("label"))
    examples = vectors.join(positives, "user_key", "left").withColumn("label", F.coalesce("label", F.lit(0.0)))
    scored = classifiers.fit_score(examples, examples)
    return scored.select(F.col("user_key").alias("customer_key"), "label", "probability")


def per_item_classifiers(spark: SparkSession, data_dir: str, department: str = "Dairy & Eggs") -> DataFrame:
    """One classifier per group of a department; every customer's targets ranked by probability."""
    tx = common.purchases(spark, data_dir)
    catalog = common.catalog(tx)
    groups = common.read_groups(spark, data_dir).where(F.col("department") == department) \
        .select(F.col("group_id").alias("item_key"))
    targets = sorted(r.item_key for r in catalog.join(groups, "item_key", "left_semi").collect())
    vectors, labels = _examples(tx, catalog)
    to_score = classifiers.feature_vectors(features.any_line_bought(tx), catalog, common.users_of(tx))
    scores = classifiers.per_item_scores(vectors, labels, targets, to_score)
    ranked = ranking.rank_within(scores, "user_key", "probability", "item_key")
    return common.as_customer_group(ranked).select(
        "customer_key", F.col("group_id").cast("long"), "probability", F.col("rank").cast("int"))


def _id_lists(pairs: DataFrame, users: DataFrame, catalog: DataFrame, **columns: str) -> DataFrame:
    """``users`` with one list of item ids for each column: those of the pairs where its condition holds."""
    ids = pairs.join(F.broadcast(catalog.select("item_key", "item_id")), "item_key") \
        .groupBy("user_key").agg(*(F.collect_set(F.when(F.expr(condition), F.col("item_id"))).alias(c) for c, condition in columns.items()))
    none = F.array().cast("array<int>")
    return users.join(ids, "user_key", "left").select("user_key", *(F.coalesce(c, none).alias(c) for c in columns))


def _bayes_weights(model: naive_bayes.NaiveBayesModel, targets: range, size: int) -> np.ndarray:
    """The Naive Bayes models of ``targets`` as a weight matrix."""
    weights = np.zeros((size, len(targets)))
    chosen = f"target_id >= {targets.start} AND target_id < {targets.stop}"
    for row in model.weights.where(chosen).select("feature_id", "target_id", "weight").toLocalIterator():
        weights[row["feature_id"], row["target_id"] - targets.start] = row["weight"]
    for row in model.targets.select(F.col("item_id").alias("target_id"), "bias", "state").where(chosen).collect():
        place = row["target_id"] - targets.start
        if row["state"] == naive_bayes.NORMAL:
            weights[-1, place] = row["bias"]
        else:
            weights[:, place] = 0
            weights[-1, place] = np.inf if row["state"] == naive_bayes.ALWAYS else -np.inf
    return weights


def choose_group_classifiers(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5) -> DataFrame:
    """For every group, the losses of four classifiers on held-out customers and which of them is chosen.

    Naive Bayes and three logistic regressions are fitted on nine tenths of the
    customers. The chosen classifiers are stored, and with them every
    customer's k best groups, as CSV.
    """
    out_dir = out_dir or run_folder(spark, "choose_group_classifiers")
    tx = common.purchases(spark, data_dir)
    catalog = common.catalog(tx)
    sets = materialize(features.next_session_sets(tx, MIN_SESSIONS_FIT)
                       .withColumn("is_train", seeded_unit_hash(42, "user_key") < 0.9))
    bayes = naive_bayes.fit(sets.where("is_train"), catalog).materialize()
    users = sets.select("user_key", "is_train").distinct()
    lists = _id_lists(sets, users.select("user_key"), catalog, features="in_history", labels="in_last").join(users, "user_key")
    examples = write_table(lists, f"{out_dir}/examples")
    customers = write_table(_id_lists(features.any_line_bought(tx), common.users_of(tx), catalog, features="true"), f"{out_dir}/customers")
    # Ties between groups go to the lower group, not to the lower number.
    groups = [r["item_key"] for r in catalog.orderBy("item_id").collect()]
    n, rows, tops = len(groups), [], None
    step = max(MOST_WEIGHTS // ((n + 1) * len(PENALTIES)), 1)
    for at in range(0, n, step):
        targets = range(at, min(at + step, n))
        models = [_bayes_weights(bayes, targets, n + 1), *linear.fit_logistic(examples.where("is_train"), n, targets, PENALTIES)]
        n_test, positives, losses = linear.log_losses(examples.where("NOT is_train"), n, targets, models)
        best = np.where(np.isnan(losses), np.inf, losses).argmin(axis=0)
        for j, target in enumerate(targets):
            rows += [(groups[target], name, n_test, int(positives[j]), None if np.isnan(losses[c, j]) else float(losses[c, j]), bool(best[j] == c))
                     for c, name in enumerate(CANDIDATES)]
        mixed = np.stack(models)[best, :, np.arange(len(targets))].T
        spark.createDataFrame([(groups[t], CANDIDATES[best[j]], float(mixed[-1, j]), mixed[:-1, j].tolist()) for j, t in enumerate(targets)],
                              "group_id long, candidate string, intercept double, weights array<double>") \
            .write.mode("append").parquet(f"{out_dir}/classifiers")
        order = np.argsort([groups[t] for t in targets])
        part = linear.best_targets(customers, n, mixed[:, order], k)
        names = spark.createDataFrame([(i, groups[at + t]) for i, t in enumerate(order.tolist())], "target int, item_key long")
        part = part.join(F.broadcast(names), "target").drop("target")
        tops = part if tops is None else tops.union(part)
    if tops is not None:
        ranked = ranking.rank_within(tops.withColumn("_key", rank_key("z")), "user_key", "_key", "item_key", k=k)
        csv_files.write_recommendations(ranked.select("user_key", "item_key", F.round("score", SCORE_DECIMALS).alias("score"), "rank"), f"{out_dir}/top_csv")
    return spark.createDataFrame(rows, "group_id long, candidate string, n_test long, n_test_positive long, log_loss double, chosen boolean")
