"""Jobs around stored data: a month-partitioned store and a stored Naive Bayes model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbasket.operators import naive_bayes
from nextbasket.plans import common
from nextbasket.plans import naive_bayes as nb_jobs
from nextbasket.sources import partitioned, receipts
from nextbasket.sources.storage import run_folder, write_table


def carded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed lines with a card, a SKU and a time (catalog not required)."""
    lines = receipts.distinct_lines(common.read_lines(spark, data_dir))
    return lines.where(F.col("customer_key").isNotNull() & F.col("sku_id").isNotNull()
                       & F.col("ts").isNotNull())


def scan_partition(spark: SparkSession, data_dir: str, month: str = "2025-12",
                   out_dir: str | None = None) -> DataFrame:
    """Write lines partitioned by month of ts and read back the one month asked for."""
    out_dir = out_dir or run_folder(spark, "scan_partition")
    store = f"{out_dir}/lines_by_month"
    partitioned.write_by_month(carded_lines(spark, data_dir).select(
        "line_id", "customer_key", "sku_id", "ts", "amount"), store)
    return partitioned.read_months(spark, store, [month]).select(
        "line_id", "customer_key", "sku_id", "ts", "amount", "month")


def nb_model_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       k: int = 5) -> DataFrame:
    """Fit, store the model as tables, reload it in a new session and score the top k."""
    out_dir = out_dir or run_folder(spark, "nb_model_roundtrip")
    tx = write_table(receipts.to_transactions(common.clean(spark, data_dir)), f"{out_dir}/purchases")
    model = nb_jobs.fit_model(tx, common.catalog(tx))
    naive_bayes.save(model, f"{out_dir}/model")
    fresh = spark.newSession()
    reloaded = naive_bayes.load(fresh, f"{out_dir}/model")
    tx_fresh = fresh.read.parquet(f"{out_dir}/purchases")
    top = nb_jobs.ranked_scores(nb_jobs.score_users(reloaded, tx_fresh), k)
    return common.as_customer_group(top).select(
        "customer_key", F.col("rank").cast("int"), "group_id", F.round("score", 6).alias("score"))
