"""Evaluation jobs on a popularity baseline, and their building blocks.

The baseline holds out the last session of every customer with more than
two sessions and predicts, for each of them, the whole catalog ranked by how
many of those customers bought each group before their last session. It
needs no training, so it isolates the evaluation code: universe, matching,
per-user and pooled metrics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbasket.operators import evaluation, ranking, splits
from nextbasket.plans import common
from nextbasket.sources.storage import materialize

MIN_SESSIONS = 2


@dataclass(frozen=True)
class Holdout:
    truth: DataFrame        # (user_key, item_key), distinct
    predictions: DataFrame  # (user_key, item_key, rank) over the whole catalog
    users: DataFrame        # (user_key) of the eligible customers


def popularity_ranking(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(item_key, rank)``: the catalog by distinct buyers in ``history``, ties to the lower key.

    The catalog is small and fixed, so this ranking is one small table.
    """
    buyers = history.groupBy("item_key").agg(F.count_distinct("user_key").alias("_buyers"))
    scored = catalog.select("item_key").join(buyers, "item_key", "left") \
        .select("item_key", F.coalesce("_buyers", F.lit(0)).alias("_buyers"))
    ranked = ranking.rank_within(scored.withColumn("_all", F.lit(0)), "_all", "_buyers", "item_key")
    return ranked.select("item_key", "rank")


def popularity_holdout(tx: DataFrame, catalog: DataFrame) -> Holdout:
    """Truth, ranked predictions and users of the popularity baseline."""
    split = splits.last_session_split(tx, MIN_SESSIONS)
    truth = split.where(F.col("side") == splits.TRUTH).select("user_key", "item_key").distinct()
    history = split.where(F.col("side") == splits.HISTORY)
    order = materialize(popularity_ranking(history, catalog))
    users = split.select("user_key").distinct()
    n = catalog.count()
    preds = users.withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(n)))) \
        .join(F.broadcast(order), "rank")
    return Holdout(truth, preds.select("user_key", "item_key", "rank"), users)


def _holdout(spark: SparkSession, data_dir: str) -> Holdout:
    tx = common.purchases(spark, data_dir)
    return popularity_holdout(tx, common.catalog(tx))


def universe_size(h: Holdout) -> int:
    return evaluation.item_universe(h.truth, h.predictions).first()["universe"]


def item_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct groups in the truth, in the uncut predictions and in either."""
    h = _holdout(spark, data_dir)
    return evaluation.item_universe(h.truth, h.predictions)


def match_predictions(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each truth or top-k pair marked tp, fn or fp."""
    h = _holdout(spark, data_dir)
    return common.as_customer_group(evaluation.match_predictions(h.truth, h.predictions, k))


def user_metrics(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per-customer confusion counts and ratios at k."""
    h = _holdout(spark, data_dir)
    out = evaluation.user_metrics(h.truth, h.predictions, universe_size(h), k)
    return out.select(F.col("user_key").alias("customer_key"), "tp", "fp", "fn", "tn", "tn_std",
                      "precision", "recall", "fpr", "fpr_std")


SUMMARY_COLUMNS = ["tp", "fp", "fn", "tn", "tn_std", "precision", "recall", "fpr", "fpr_std",
                   "global_precision", "global_recall", "global_fpr", "global_fpr_std"]


def usage_metrics(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The thirteen summary numbers at one k."""
    h = _holdout(spark, data_dir)
    return evaluation.usage_metrics(h.truth, h.predictions, universe_size(h), k) \
        .select(*SUMMARY_COLUMNS)


def metrics_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary numbers for k = 1..10 from one join."""
    h = _holdout(spark, data_dir)
    out = evaluation.metrics_by_k(h.truth, h.predictions, universe_size(h))
    return out.select(F.col("k").cast("int"), *SUMMARY_COLUMNS)

