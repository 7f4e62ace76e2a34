"""Content-based recommendation jobs over product groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbasket.operators import content, evaluation, splits
from nextbasket.plans import common, naive_bayes
from nextbasket.sources import csv_files, receipts
from nextbasket.sources.storage import materialize, run_folder, write_table


def turnover_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net amount per group over all valid lines, with or without a card."""
    lines = receipts.clean_lines(common.read_lines(spark, data_dir),
                                 common.read_products(spark, data_dir), require_customer=False)
    return content.turnover(lines.select(F.col("group_id").alias("item_key"), "amount"))


def weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized spend TF-IDF weights ``(user_key, item_key, weight)``."""
    tx = common.purchases(spark, data_dir)
    return content.normalize_weights(content.spend_tfidf(tx, turnover_of(spark, data_dir)))


def spend_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's groups weighted by spend share times log inverse turnover share."""
    tx = common.purchases(spark, data_dir)
    out = content.spend_tfidf(tx, turnover_of(spark, data_dir))
    return common.as_customer_group(out).select("customer_key", "group_id", "spend", "tfidf")


def normalize_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend TF-IDF scaled to unit length per customer."""
    return common.as_customer_group(weights(spark, data_dir)).select("customer_key", "group_id", "weight")


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.basket_vectors(weights(spark, data_dir), common.read_vectors(spark, data_dir))


def basket_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean of the given group vectors per customer."""
    return _baskets(spark, data_dir).select(F.col("user_key").alias("customer_key"), "vector")


def _recommend_out(ranked: DataFrame) -> DataFrame:
    return common.as_customer_group(ranked).select(
        "customer_key", F.col("rank").cast("int"), "group_id", "cosine")


def content_recommend(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k groups closest by cosine to each customer's basket vector."""
    baskets = materialize(_baskets(spark, data_dir))
    return _recommend_out(content.recommend_by_cosine(baskets, common.read_vectors(spark, data_dir), k))


def content_recommend_approx(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """As content_recommend, with LSH candidates instead of the whole catalog."""
    baskets = materialize(_baskets(spark, data_dir))
    ranked = content.recommend_by_cosine_approx(baskets, common.read_vectors(spark, data_dir), k)
    return _recommend_out(ranked)


def _similar_out(ranked: DataFrame) -> DataFrame:
    return ranked.select(F.col("item_key").alias("group_id"), F.col("rank").cast("int"),
                         F.col("similar_key").alias("similar_group_id"), "cosine")


def similar_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each group's k nearest other groups by cosine of the given vectors."""
    return _similar_out(content.similar_items(common.read_vectors(spark, data_dir), k))


def similar_items_approx(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each group's nearest groups found by LSH, with exact cosines."""
    return _similar_out(content.similar_items_approx(common.read_vectors(spark, data_dir), k))


def item_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-hot vector of each group at its dictionary index."""
    catalog = common.catalog(common.purchases(spark, data_dir))
    return content.one_hot(catalog).select(F.col("item_key").alias("group_id"), "size",
                                           "position", "value")


def content_one_hot_recommend(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The content recommender with one-hot group vectors."""
    tx = common.purchases(spark, data_dir)
    catalog = common.catalog(tx)
    w = content.normalize_weights(content.spend_tfidf(tx, turnover_of(spark, data_dir)))
    return _recommend_out(content.recommend_one_hot(w, catalog, k))


def learned_vectors(tx: DataFrame, **options) -> DataFrame:
    """Item2Vec group vectors ``(item_key bigint, vector)`` learned from sessions."""
    vectors = content.item2vec(tx, **options)
    return vectors.select(F.col("item_key").cast("long").alias("item_key"), "vector")


def item2vec(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Group vectors learned from baskets, one sentence per session; stored."""
    out_dir = out_dir or run_folder(spark, "item2vec")
    stored = write_table(learned_vectors(common.purchases(spark, data_dir)), f"{out_dir}/group_vectors")
    return stored.select(F.col("item_key").alias("group_id"), "vector")


def item2vec_similar_groups(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            k: int = 10) -> DataFrame:
    """Each group's k nearest groups under vectors learned from baskets."""
    out_dir = out_dir or run_folder(spark, "item2vec_similar_groups")
    vectors = write_table(learned_vectors(common.purchases(spark, data_dir)), f"{out_dir}/group_vectors")
    return _similar_out(content.similar_items(vectors, k))


def content_recommend_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          k: int = 5) -> DataFrame:
    """The whole content job: learn vectors, weight spend, build baskets, export top k."""
    out_dir = out_dir or run_folder(spark, "content_recommend_job")
    tx = common.staged_purchases(spark, data_dir, out_dir)
    vectors = write_table(learned_vectors(tx), f"{out_dir}/group_vectors")
    w = content.normalize_weights(content.spend_tfidf(tx, turnover_of(spark, data_dir)))
    baskets = write_table(content.basket_vectors(w, vectors), f"{out_dir}/basket_vectors")
    top = write_table(content.recommend_by_cosine(baskets, vectors, k), f"{out_dir}/top")
    csv_files.write_recommendations(top.select("user_key", "item_key", "cosine", "rank"),
                                    f"{out_dir}/top_csv")
    return _recommend_out(top)


def content_validate_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hide the last session of the test customers, recommend from their earlier baskets, measure k 1 to 10.

    Hidden purchases count nowhere: neither in the baskets nor in the turnover that weighs the groups.
    """
    out_dir = out_dir or run_folder(spark, "content_validate_holdout")
    _, test = naive_bayes.train_test(common.purchases(spark, data_dir))
    split = materialize(splits.last_session_split(test, naive_bayes.MIN_SESSIONS_VALIDATE))
    hidden, history = (split.where(F.col("side") == side) for side in (splits.TRUTH, splits.HISTORY))
    known_turnover = turnover_of(spark, data_dir).join(
        content.turnover(hidden).withColumnRenamed("turnover", "_hidden"), "item_key", "left") \
        .select("item_key", (F.col("turnover") - F.coalesce("_hidden", F.lit(0))).alias("turnover"))
    vectors = common.read_vectors(spark, data_dir)
    weighted = content.normalize_weights(content.spend_tfidf(history, materialize(known_turnover)))
    baskets = materialize(content.basket_vectors(weighted, vectors))
    truth = hidden.select("user_key", "item_key").distinct()
    # Every basket is compared with every vector, so all items that have one are predicted for somebody.
    predicted = vectors.select("item_key") if not baskets.isEmpty() else truth.select("item_key")
    universe = evaluation.item_universe(truth, predicted).first()["universe"]
    metrics = evaluation.metrics_by_k(truth, content.recommend_by_cosine(baskets, vectors, 10), universe)
    return write_table(metrics.select(
        F.col("k").cast("int"), "n_users", "tp", "fp", "fn", "tn", "tn_std", "precision", "recall", "fpr", "fpr_std",
        "global_precision", "global_recall", "global_fpr", "global_fpr_std").coalesce(1), f"{out_dir}/metrics")
