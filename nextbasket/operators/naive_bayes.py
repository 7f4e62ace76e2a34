"""Bernoulli Naive Bayes next-basket recommender, all items fitted at once.

For every target item i one binary model predicts "i is in the user's next
basket" from the items bought before. With N example users, n_i of them
having i in their last session, m_j having j in their history and c_ij both,
and smoothing a (the prior is not smoothed):

    p1_ij  = (c_ij + a) / (n_i + 2a)
    p0_ij  = (m_j - c_ij + a) / (N - n_i + 2a)
    w_ij   = ln(p1 / (1 - p1)) - ln(p0 / (1 - p0))
    bias_i = ln(n_i / (N - n_i)) + sum over all catalog j of ln((1 - p1) / (1 - p0))
    z_ui   = bias_i + sum over j in the user's features of w_ij
    score  = 1 / (1 + exp(-z))

Pairs with c_ij = 0 still carry weight, so the weight table covers the whole
catalog grid. An item nobody had next (n_i = 0) always scores 0, and an item
everybody had (n_i = N) always scores 1; these rank last and first.

The ``ratio`` variant divides by the feature marginals instead of the
negative class: ``q_j = (m_j + a) / (N + 2a)`` replaces ``p0`` and the prior
term is ``ln(n_i / N)``; its log score is returned unnormalized.

Fitting costs one co-occurrence aggregation: each example user's last-session
items meet their history items, at most |catalog|^2 pairs per user however
many lines the user has, and ``groupBy(target, feature).count()`` combines
them map-side. Scoring gathers each user's features in one row and multiplies
blocks of users with the weight grid, so only the features are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbasket.functions.ranking_keys import RANK_DECIMALS, SCORE_DECIMALS, rank_key
from nextbasket.operators.bounded import checked_size
from nextbasket.sources.storage import materialize

MAX_CATALOG = 20_000
# Weight grids up to this many doubles (about 32 MB) are held whole by every task
# that scores; larger ones are met by a shuffle join of (feature, target) rows.
MAX_DENSE_WEIGHTS = 4_000_000
# Scores that one task works out, so that sorting them afterwards fits in its memory.
TASK_SCORES = 2_000_000
BIAS_FEATURE = -1
ALWAYS, NEVER, NORMAL = 1, -1, 0


@dataclass(frozen=True)
class NaiveBayesModel:
    """Fitted parameters as tables.

    ``targets``: ``item_key, item_id, n_examples, n_target, n_feature, bias, state``
    (state 1: always bought next, -1: never, 0: otherwise).
    ``weights``: ``target_id, feature_id, target_key, feature_key, n_examples,
    n_target, n_feature, n_both, weight`` over the whole catalog grid.
    """
    targets: DataFrame
    weights: DataFrame
    kind: str = "posterior"

    def materialize(self) -> "NaiveBayesModel":
        return NaiveBayesModel(materialize(self.targets), materialize(self.weights), self.kind)


def _log_odds(p):
    return F.log(p / (F.lit(1.0) - p))


def fit(sets: DataFrame, catalog: DataFrame, n_examples: int | None = None,
        smoothing: float = 1.0, kind: str = "posterior") -> NaiveBayesModel:
    """Fit all per-item models from next-basket sets.

    ``sets``: ``(user_key, item_key, in_history, in_last)`` of the example
    users (see ``features.next_session_sets``); ``catalog``: the item
    dictionary ``(item_key, item_id)`` with dense ids, which may hold items no
    example user bought; ``n_examples``: the number of example users N,
    including users with no flagged item (default: the distinct users of
    ``sets``, which holds every example user).
    """
    if kind not in ("posterior", "ratio"):
        raise ValueError("kind is 'posterior' or 'ratio'")
    if n_examples is None:
        n_examples = sets.select("user_key").distinct().count()
    n_items = checked_size(catalog, MAX_CATALOG, "Naive Bayes catalog")
    a = F.lit(float(smoothing))
    big_n = F.lit(float(n_examples))
    last = sets.where("in_last").select("user_key", F.col("item_key").alias("target_key"))
    hist = sets.where("in_history").select("user_key", F.col("item_key").alias("feature_key"))
    n_target = last.groupBy(F.col("target_key").alias("item_key")).agg(F.count(F.lit(1)).alias("n_target"))
    n_feature = hist.groupBy(F.col("feature_key").alias("item_key")).agg(F.count(F.lit(1)).alias("n_feature"))
    both = last.join(hist, "user_key").groupBy("target_key", "feature_key") \
        .agg(F.count(F.lit(1)).alias("n_both"))
    stats = catalog.select("item_key", "item_id") \
        .join(n_target, "item_key", "left").join(n_feature, "item_key", "left") \
        .select("item_key", "item_id",
                F.coalesce("n_target", F.lit(0)).cast("long").alias("n_target"),
                F.coalesce("n_feature", F.lit(0)).cast("long").alias("n_feature"))
    stats = materialize(stats)
    features = F.broadcast(stats.select(F.col("item_id").alias("feature_id"),
                                        F.col("item_key").alias("feature_key"), "n_feature"))
    grid = stats.select(F.col("item_id").alias("target_id"), F.col("item_key").alias("target_key"),
                        "n_target") \
        .withColumn("feature_id", F.explode(F.sequence(F.lit(0), F.lit(n_items - 1)))) \
        .join(features, "feature_id") \
        .join(both, ["target_key", "feature_key"], "left") \
        .withColumn("n_both", F.coalesce("n_both", F.lit(0)).cast("long"))
    c, n_i, m_j = F.col("n_both"), F.col("n_target"), F.col("n_feature")
    p1 = (c + a) / (n_i + F.lit(2.0) * a)
    if kind == "posterior":
        p0 = (m_j - c + a) / (big_n - n_i + F.lit(2.0) * a)
    else:
        p0 = (m_j + a) / (big_n + F.lit(2.0) * a)
    weights = grid.select(
        "target_id", "feature_id", "target_key", "feature_key",
        F.lit(n_examples).cast("long").alias("n_examples"), "n_target", "n_feature", "n_both",
        (_log_odds(p1) - _log_odds(p0)).alias("weight"),
        F.log((F.lit(1.0) - p1) / (F.lit(1.0) - p0)).alias("_neg"))
    neg = weights.groupBy("target_id").agg(F.sum("_neg").alias("_neg_sum"))
    if kind == "posterior":
        prior = F.log(F.col("n_target") / (big_n - F.col("n_target")))
        state = (F.when(F.col("n_target") == 0, NEVER)
                 .when(F.col("n_target") == n_examples, ALWAYS).otherwise(NORMAL))
    else:
        prior = F.log(F.col("n_target") / big_n)
        state = F.when(F.col("n_target") == 0, NEVER).otherwise(NORMAL)
    targets = stats.join(neg, stats.item_id == neg.target_id).select(
        "item_key", "item_id", F.lit(n_examples).cast("long").alias("n_examples"),
        "n_target", "n_feature",
        F.when(state == NORMAL, prior + F.col("_neg_sum")).alias("bias"),
        state.cast("int").alias("state"))
    return NaiveBayesModel(targets, weights.drop("_neg"), kind)


def fit_output(model: NaiveBayesModel) -> DataFrame:
    """The weight grid with each target's bias on every row."""
    bias = F.broadcast(model.targets.select(F.col("item_id").alias("target_id"), "bias"))
    return model.weights.join(bias, "target_id")


def _weight_grid(table: DataFrame, n_targets: int) -> np.ndarray:
    """Weights by feature and target id; the last row is that of ``BIAS_FEATURE``."""
    grid = np.zeros((n_targets + 1, n_targets))
    rows = table.select("feature_id", "target_id", "weight").toArrow()
    feature, target, weight = (column.to_numpy() for column in rows.columns)
    grid[feature, target] = weight
    return grid


def _dense_sums(feats: DataFrame, table: DataFrame, n_targets: int) -> DataFrame:
    """Per user, the sum over their features of each feature's weights for all targets.

    The rows stay partitioned by user, so ranking them needs no further shuffle.
    """
    grid = _weight_grid(table, n_targets)

    def add_up(features: pd.Series) -> pd.Series:
        counts = np.zeros((len(features), len(grid)))
        lengths = features.str.len().to_numpy(dtype=np.int64)
        if len(features):
            np.add.at(counts, (np.repeat(np.arange(len(features)), lengths), np.concatenate(features.to_numpy())), 1.0)
        return pd.Series(list(counts @ grid), dtype=object)

    n_users = feats.where(F.col("feature_id") == BIAS_FEATURE).count()
    tasks = max(n_users * n_targets // TASK_SCORES + 1, feats.sparkSession.sparkContext.defaultParallelism)
    rows = feats.repartition(tasks, "user_key").groupBy("user_key").agg(F.collect_list("feature_id").alias("_f"))
    sums = rows.select("user_key", F.pandas_udf(add_up, "array<double>")("_f").alias("_v"))
    return sums.select("user_key", F.posexplode("_v").alias("target_id", "_z"))


def score(model: NaiveBayesModel, users: DataFrame, features: DataFrame) -> DataFrame:
    """Log-odds and probability of every catalog item for every user of ``users``.

    ``features``: ``(user_key, item_key)``, the items the user counts as
    bought; items outside the catalog are ignored. Users without features
    score the bias alone. Returns ``(user_key, item_key, z, score, sort_key)``
    where ``sort_key`` is the rounded log-odds, +inf/-inf for items always or
    never bought next; ``z`` and ``score`` follow the model kind (the ratio
    variant reports the log score and a null for never-bought items).
    """
    ids = F.broadcast(model.targets.select("item_key", F.col("item_id").alias("feature_id")))
    feats = features.select("user_key", "item_key").join(ids, "item_key") \
        .select("user_key", "feature_id")
    feats = feats.unionByName(users.select("user_key", F.lit(BIAS_FEATURE).alias("feature_id")))
    bias_rows = model.targets.select(
        F.lit(BIAS_FEATURE).alias("feature_id"), F.col("item_id").alias("target_id"),
        F.coalesce("bias", F.lit(0.0)).alias("weight"))
    table = model.weights.select("feature_id", "target_id", "weight").unionByName(bias_rows)
    n_targets = checked_size(model.targets, MAX_CATALOG, "Naive Bayes catalog")
    if n_targets * (n_targets + 1) <= MAX_DENSE_WEIGHTS:
        sums = _dense_sums(feats, table, n_targets)
    else:
        sums = feats.join(table, "feature_id") \
            .groupBy("user_key", "target_id").agg(F.sum("weight").alias("_z"))
    targets = F.broadcast(model.targets.select(
        F.col("item_id").alias("target_id"), "item_key", "state"))
    scored = sums.join(targets, "target_id")
    state = F.col("state")
    if model.kind == "posterior":
        z = F.col("_z")
        prob = (F.when(state == ALWAYS, F.lit(1.0)).when(state == NEVER, F.lit(0.0))
                .otherwise(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_z")))))
    else:
        z = F.when(state != NEVER, F.col("_z"))
        prob = F.exp(z)
    sort_key = (F.when(state == ALWAYS, F.lit(float("inf")))
                .when(state == NEVER, F.lit(float("-inf")))
                .otherwise(rank_key("_z", RANK_DECIMALS)))
    return scored.select("user_key", "item_key", z.alias("z"), prob.alias("score"),
                         sort_key.alias("sort_key"))


def report_score(col: str = "score") -> F.Column:
    """Probability rounded for reports."""
    return F.round(F.col(col), SCORE_DECIMALS)


def save(model: NaiveBayesModel, path: str) -> None:
    """Store the model as Parquet tables ``targets`` and ``weights`` plus its kind."""
    model.targets.write.mode("overwrite").parquet(f"{path}/targets")
    model.weights.write.mode("overwrite").parquet(f"{path}/weights")
    spark = model.targets.sparkSession
    spark.createDataFrame([(model.kind,)], "kind string").write.mode("overwrite").parquet(f"{path}/kind")


def load(spark, path: str) -> NaiveBayesModel:
    """Reload a stored model; every catalog item keeps its target row, so an
    item with no positive label still scores 0."""
    kind = spark.read.parquet(f"{path}/kind").first()["kind"]
    return NaiveBayesModel(spark.read.parquet(f"{path}/targets"),
                           spark.read.parquet(f"{path}/weights"), kind)
