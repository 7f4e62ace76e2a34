"""Table loading and steps shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbasket.functions.times import local_time
from nextbasket.operators import encoding
from nextbasket.operators.bounded import sized_broadcast
from nextbasket.sources import catalog as catalog_io
from nextbasket.sources import receipts
from nextbasket.sources.storage import materialize, write_table


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return receipts.read_receipt_lines(spark, table_path(data_dir, "receipt_lines"))


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_io.read_products(spark, table_path(data_dir, "products"))


def read_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_io.read_product_groups(spark, table_path(data_dir, "product_groups"))


def read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors as ``(item_key, vector array<double>)``."""
    return catalog_io.read_group_vectors(spark, table_path(data_dir, "group_vectors"))


def read_sku_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trained factors of the whole assortment as ``(key, factors array<double>)``."""
    return catalog_io.read_sku_factors(spark, table_path(data_dir, "sku_factors"))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean purchase lines (one row per valid distinct line_id)."""
    return receipts.clean_lines(read_lines(spark, data_dir), read_products(spark, data_dir))


def purchases(spark: SparkSession, data_dir: str, item: str = "group_id") -> DataFrame:
    """Purchases as transactions ``(user_key, item_key, ts, amount, seq)``.

    The valid distinct lines are checkpointed once, so a job that reads its
    transactions several times shuffles the feed by ``line_id`` only once.
    """
    return materialize(receipts.to_transactions(clean(spark, data_dir), item=item))


def purchases_between(spark: SparkSession, data_dir: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Purchases with ``start <= ts < end``; other times are skipped while the feed is read."""
    lines = read_lines(spark, data_dir).where((F.col("ts") >= local_time(start)) & (F.col("ts") < local_time(end)))
    return receipts.to_transactions(receipts.clean_lines(lines, read_products(spark, data_dir)))


def sku_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines with a card, a time and a SKU of the catalog (grouped or not), as transactions of SKUs."""
    lines = receipts.distinct_lines(read_lines(spark, data_dir).where(
        "customer_key IS NOT NULL AND sku_id IS NOT NULL AND ts IS NOT NULL"))
    skus = read_products(spark, data_dir).select("sku_id")
    known = lines.join(sized_broadcast(skus), "sku_id", "left_semi") \
        .withColumn("amount", F.coalesce("amount", receipts.zero_amount()))
    return receipts.to_transactions(known, item="sku_id")


def staged_purchases(spark: SparkSession, data_dir: str, out_dir: str,
                     item: str = "group_id") -> DataFrame:
    """Write the clean purchase table once and read transactions back from it.

    Jobs with several steps read the stored table instead of re-deriving the
    valid distinct lines from the raw feed for every step.
    """
    stored = write_table(clean(spark, data_dir), f"{out_dir}/purchases")
    return receipts.to_transactions(stored, item=item)


def catalog(tx: DataFrame) -> DataFrame:
    """The item dictionary of the transactions, materialized for reuse."""
    return materialize(encoding.item_dictionary(tx))


def users_of(tx: DataFrame) -> DataFrame:
    return tx.select("user_key").distinct()


def as_customer_group(df: DataFrame) -> DataFrame:
    """Rename generic keys to the receipt names (customer_key, group_id)."""
    return df.withColumnRenamed("user_key", "customer_key").withColumnRenamed("item_key", "group_id")


def restricted_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-restricted product groups as ``item_key``: never recommended."""
    return read_groups(spark, data_dir).where(F.col("restricted")) \
        .select(F.col("group_id").alias("item_key"))
