"""Matrix factorization jobs: fit, score, top N, fold-in, validation, SKU export."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from nextbasket.operators import encoding, evaluation, factorization as mf, features, pipeline, product_search, ranking, splits
from nextbasket.plans import common
from nextbasket.plans.naive_bayes import train_test
from nextbasket.sources import csv_files, receipts
from nextbasket.sources.storage import materialize, run_folder, write_table

FACTORS = 8
REG = 0.01
ITERATIONS = 30
MIN_SESSIONS_VALIDATE = 2


def counts_of(tx: DataFrame) -> DataFrame:
    """``(user_key, item_key, n)``: purchase lines per pair, amount ignored."""
    return features.interaction_counts(tx).select("user_key", "item_key", F.col("n_lines").alias("n"))


def _factor_table(users: DataFrame, items: DataFrame) -> DataFrame:
    return users.select(F.lit("user").alias("entity"), F.col("key").cast("string").alias("entity_key"),
                        "factors") \
        .unionByName(items.select(F.lit("item").alias("entity"),
                                  F.col("key").cast("string").alias("entity_key"), "factors"))


def als_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Implicit ALS on customer x group line counts (8 factors, reg 0.01, 30 iterations)."""
    out_dir = out_dir or run_folder(spark, "als_fit")
    counts = materialize(counts_of(common.purchases(spark, data_dir)))
    users, items = mf.als_fit(counts, FACTORS, REG, ITERATIONS)
    write_table(users, f"{out_dir}/user_factors")
    write_table(items, f"{out_dir}/item_factors")
    return write_table(_factor_table(users, items), f"{out_dir}/factors")


def _given_item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors used as fixed item factors ``(key, factors)``."""
    return common.read_vectors(spark, data_dir).select(F.col("item_key").alias("key"),
                                                       F.col("vector").alias("factors"))


def _mean_scores(spark: SparkSession, data_dir: str):
    tx = common.purchases(spark, data_dir)
    items = _given_item_factors(spark, data_dir)
    users = materialize(mf.mean_factors(tx, items))
    return tx, mf.score_all(users, items)


def als_score_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer against every vectored group by factor dot product, ranked."""
    _, scored = _mean_scores(spark, data_dir)
    return common.as_customer_group(mf.rank_scores(scored)).select(
        "customer_key", "group_id", "score", F.col("rank").cast("int"))


def als_top_n(spark: SparkSession, data_dir: str, n: int = 10, filter_liked: bool = True,
              filter_items: bool = True) -> DataFrame:
    """Best n groups per customer after the optional exclusions, ranked after filtering."""
    tx, scored = _mean_scores(spark, data_dir)
    if filter_liked:
        scored = ranking.exclude_seen(scored, tx)
    if filter_items:
        scored = ranking.exclude_items(scored, common.restricted_groups(spark, data_dir))
    return common.as_customer_group(mf.rank_scores(scored, n)).select(
        "customer_key", "group_id", "score", F.col("rank").cast("int"))


def als_top_n_approx(spark: SparkSession, data_dir: str, n: int = 10, share: float = 0.08) -> DataFrame:
    """Nearly all of each customer's best n SKUs of a large assortment, of which ``share`` is scored.

    A customer's factor is the mean factor of the SKUs they bought; customers
    who bought none with a factor are absent.
    """
    items = common.read_sku_factors(spark, data_dir)
    bought = common.read_lines(spark, data_dir).where("customer_key IS NOT NULL AND ts IS NOT NULL AND sku_id IS NOT NULL") \
        .select(F.col("customer_key").alias("user_key"), F.col("sku_id").alias("item_key"))
    users = materialize(mf.mean_factors(bought, items))
    return product_search.top_products(users, items, n, share).select(
        F.col("user_key").alias("customer_key"), F.col("rank").cast("int"), F.col("item_key").alias("sku_id"), "score")


def als_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer factors folded in from purchase counts against the given group vectors."""
    counts = counts_of(common.purchases(spark, data_dir))
    items = _given_item_factors(spark, data_dir)
    k = len(items.first()["factors"])
    return mf.fold_in(counts, items, k, REG).select(F.col("key").alias("customer_key"), "factors")


def als_validate_fold_in(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit on training customers; fold in test customers from history; metrics for k 1..10."""
    out_dir = out_dir or run_folder(spark, "als_validate_fold_in")
    tx = common.purchases(spark, data_dir)
    train, test = train_test(tx)
    _, items = mf.als_fit(materialize(counts_of(train)), FACTORS, REG, ITERATIONS)
    split = splits.last_session_split(test, MIN_SESSIONS_VALIDATE)
    truth = split.where(F.col("side") == splits.TRUTH).select("user_key", "item_key").distinct()
    history = split.where(F.col("side") == splits.HISTORY)
    users = materialize(mf.fold_in(counts_of(history), items, FACTORS, REG))
    ranked = mf.rank_scores(mf.score_all(users, items))
    universe = evaluation.item_universe(truth, ranked).first()["universe"]
    metrics = evaluation.metrics_by_k(truth, ranked, universe).select(
        F.col("k").cast("int"), "n_users", (F.col("tp") + F.col("fn")).alias("n_truth"),
        "precision", "recall", "global_precision", "global_recall")
    return write_table(metrics.coalesce(1), f"{out_dir}/metrics")


def als_save_reload_recommend(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              since: str = "2025-12-01", k: int = 5) -> DataFrame:
    """Fit on purchases before ``since``, store and reload the recommender, and recommend to later customers.

    The stored pipeline is all that the new session uses of the fit. It works
    out every customer's factors from their purchases, so it also serves
    customers it was not fitted on.
    """
    out_dir = out_dir or run_folder(spark, "als_save_reload_recommend")
    tx = common.purchases(spark, data_dir)
    start = F.lit(since).cast("timestamp_ntz")
    recommender = pipeline.FactorizationRecommender(k=k, factors=FACTORS, penalty=REG, iterations=ITERATIONS, startScale=1.0)
    Pipeline(stages=[pipeline.LineCounts(), recommender]).fit(tx.where(F.col("ts") < start)).write().overwrite().save(f"{out_dir}/model")

    fresh = spark.newSession()
    model = PipelineModel.read().session(fresh).load(f"{out_dir}/model")
    tx = common.purchases(fresh, data_dir)
    active = tx.groupBy("user_key").agg(F.count("*").alias("n_lines"), F.max("ts").alias("_last")).where(F.col("_last") >= start)
    top = write_table(common.as_customer_group(model.transform(splits.join_user_stats(tx, active)))
                      .select("customer_key", "rank", "group_id", "score"), f"{out_dir}/top")
    csv_files.write_recommendations(top.select("customer_key", "group_id", "score", "rank"), f"{out_dir}/top_csv")
    return top


def _latest_restart(spark: SparkSession, folder: str):
    """``(iteration, item factors)`` of the latest stored restart point, or None."""
    try:
        stored = spark.read.parquet(folder)
    except AnalysisException:
        return None
    last = stored.agg(F.max("iteration")).first()[0]
    if last is None:
        return None
    return last, stored.where(F.col("iteration") == last).drop("iteration")


def als_recommend_top10_exact(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """ALS at SKU grain from stated starting factors: every customer's exact top k SKUs.

    Start values are hashes of the SKU numbers, so a run can be repeated
    anywhere. SKUs are multiplied in blocks, and blocks whose factors cannot
    reach a customer's top k are left out.
    """
    out_dir = out_dir or run_folder(spark, "als_recommend_top10_exact")
    counts = materialize(counts_of(common.sku_transactions(spark, data_dir)))
    users, items = mf.als_fit(counts, FACTORS, REG, ITERATIONS, start_scale=1.0)
    users = write_table(users, f"{out_dir}/user_factors")
    items = write_table(items, f"{out_dir}/item_factors")
    top = write_table(product_search.top_products(users, items, k, exact=True).select(
        F.col("user_key").alias("customer_key"), F.col("rank").cast("int"), F.col("item_key").alias("sku_id"), "score"), f"{out_dir}/top")
    csv_files.write_recommendations(top.select("customer_key", "sku_id", "score", "rank"), f"{out_dir}/top_csv")
    return top


def als_recommend_top10(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        k: int = 10, restart_every: int = 5) -> DataFrame:
    """ALS at SKU grain: dictionaries, fit with restart points, every customer's top k SKUs.

    SKUs and customers get dense 32-bit ids; item factors are stored every
    ``restart_every`` iterations under ``restart/``, and a rerun with the
    same ``out_dir`` resumes from the latest one.
    """
    out_dir = out_dir or run_folder(spark, "als_recommend_top10")
    lines = receipts.distinct_lines(common.read_lines(spark, data_dir)).where(
        F.col("customer_key").isNotNull() & F.col("sku_id").isNotNull() & F.col("ts").isNotNull())
    skus = common.read_products(spark, data_dir).select("sku_id")
    lines = lines.join(F.broadcast(skus), "sku_id", "left_semi")
    tx = write_table(lines.select(F.col("customer_key").alias("user_key"),
                                  F.col("sku_id").alias("item_key"), "ts", "amount",
                                  F.col("line_id").alias("seq")), f"{out_dir}/lines")
    users = write_table(encoding.user_dictionary(tx), f"{out_dir}/user_dictionary")
    items = write_table(encoding.item_dictionary(tx), f"{out_dir}/item_dictionary")
    encoded = encoding.encode(tx, users, items)
    counts = write_table(encoded.groupBy(F.col("user_id").alias("user_key"),
                                         F.col("item_id").alias("item_key"))
                         .agg(F.count(F.lit(1)).alias("n")), f"{out_dir}/counts")
    restart_dir = f"{out_dir}/restart"

    def store(iteration: int, item_factors: DataFrame) -> None:
        if iteration % restart_every == 0 or iteration == ITERATIONS:
            item_factors.withColumn("iteration", F.lit(iteration)).write.mode("append") \
                .partitionBy("iteration").parquet(restart_dir)

    user_f, item_f = mf.als_fit(counts, FACTORS, REG, ITERATIONS,
                                resume_from=_latest_restart(spark, restart_dir), on_iteration=store)
    user_f = write_table(user_f, f"{out_dir}/user_factors")
    item_f = write_table(item_f, f"{out_dir}/item_factors")
    # Items go by their SKU again before ranking, since ties go to the lower SKU.
    sku_f = item_f.join(items.select(F.col("item_id").alias("key"), "item_key"), "key") \
        .select(F.col("item_key").alias("key"), "factors")
    top = product_search.top_products(user_f, sku_f, k, exact=True)
    names = users.select(F.col("user_id").alias("user_key"), F.col("user_key").alias("customer_key"))
    result = write_table(top.join(names, "user_key").select("customer_key",
                                        F.col("rank").cast("int"),
                                        F.col("item_key").alias("sku_id"), "score"), f"{out_dir}/top")
    csv_files.write_recommendations(result.select("customer_key", "sku_id", "score", "rank"),
                                    f"{out_dir}/top_csv")
    return result
