"""Data preparation jobs: ingest, dictionaries, encoding, splits and features.

Every job reads the receipt feed and the catalog from a data folder, keeps
the valid distinct purchase lines (see ``sources.receipts``) and returns one
DataFrame in the receipt names (``customer_key``, ``group_id``).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbasket.operators import encoding, features, ranking, splits
from nextbasket.plans import common
from nextbasket.sources import receipts
from nextbasket.sources.storage import run_folder, write_table


def ingest_receipt_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw feed: write quarantined lines and the clean purchase table.

    Each distinct line_id lands in exactly one of the two outputs. The clean
    table is returned as read back from storage.
    """
    out_dir = out_dir or run_folder(spark, "ingest_receipt_lines")
    classified = receipts.classify_lines(common.read_lines(spark, data_dir),
                                         common.read_products(spark, data_dir))
    staged = write_table(classified, f"{out_dir}/classified")
    write_table(staged.where(F.col("reason").isNotNull()).drop("group_id"), f"{out_dir}/quarantine")
    clean = staged.where(F.col("reason").isNull()).select(*[
        F.coalesce(F.col("amount"), receipts.zero_amount()).alias("amount") if c == "amount" else F.col(c)
        for c in receipts.CLEAN_COLUMNS])
    return write_table(clean, f"{out_dir}/purchases")


def _dictionary_job(spark: SparkSession, data_dir: str, out_dir: str | None, which: str) -> DataFrame:
    tx = common.purchases(spark, data_dir)
    out_dir = out_dir or run_folder(spark, f"{which}_dictionary")
    if which == "user":
        stored = write_table(encoding.user_dictionary(tx), f"{out_dir}/user_dictionary")
        return stored.select(F.col("user_key").alias("customer_key"), "user_id")
    stored = write_table(encoding.item_dictionary(tx), f"{out_dir}/item_dictionary")
    return stored.select(F.col("item_key").alias("group_id"), "item_id")


def build_user_dictionary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers numbered 0..n-1 by their earliest (ts, line_id), stored for reuse."""
    return _dictionary_job(spark, data_dir, out_dir, "user")


def build_item_dictionary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Groups bought, numbered 0..n-1 by their earliest (ts, line_id): the catalog."""
    return _dictionary_job(spark, data_dir, out_dir, "item")


def encode_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase line with dense user and item ids instead of raw keys."""
    tx = common.purchases(spark, data_dir)
    users = common.materialize(encoding.user_dictionary(tx))
    items = common.catalog(tx)
    return encoding.encode(tx, users, items).select("seq", "user_id", "item_id", "ts", "amount")


def restrict_users(spark: SparkSession, data_dir: str, min_sessions: int = 2) -> DataFrame:
    """The dictionary narrowed to customers with more than ``min_sessions`` sessions."""
    tx = common.purchases(spark, data_dir)
    users = encoding.user_dictionary(tx)
    kept = splits.session_stats(tx).where(F.col("n_sessions") > min_sessions)
    return encoding.restrict_users(users, kept).select(
        F.col("user_key").alias("customer_key"), "user_id")


def filter_min_history(spark: SparkSession, data_dir: str, min_hist: int = 3, k: int = 1) -> DataFrame:
    """Customers with at least ``min_hist + k`` purchase lines, with their line count."""
    tx = common.purchases(spark, data_dir)
    return splits.filter_min_history(tx, min_hist, k).select(
        F.col("user_key").alias("customer_key"), "n_lines")


def _leave_k_out(spark, data_dir, k, min_hist, time_aware, seed) -> DataFrame:
    tx = common.purchases(spark, data_dir)
    out = splits.leave_k_out(tx, k=k, min_hist=min_hist, time_aware=time_aware, seed=seed)
    return out.select(F.col("seq").alias("line_id"), F.col("user_key").alias("customer_key"),
                      F.col("item_key").alias("group_id"), "ts", "amount", "side")


def leave_k_out_time(spark: SparkSession, data_dir: str, k: int = 1, min_hist: int = 3) -> DataFrame:
    """Each eligible customer's last k lines by (ts, line_id) held out as truth."""
    return _leave_k_out(spark, data_dir, k, min_hist, True, 42)


def leave_k_out_random(spark: SparkSession, data_dir: str, k: int = 1, min_hist: int = 3,
                       seed: int = 42) -> DataFrame:
    """k lines per eligible customer held out by a seeded hash of the line id."""
    return _leave_k_out(spark, data_dir, k, min_hist, False, seed)


def session_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer and session (distinct ts), numbered in time order."""
    tx = common.purchases(spark, data_dir)
    return splits.session_index(tx).withColumnRenamed("user_key", "customer_key")


def aggregate_user_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer and group: summed amount, latest time, line count."""
    tx = common.purchases(spark, data_dir)
    return common.as_customer_group(features.aggregate_user_item(tx))


def session_holdout(spark: SparkSession, data_dir: str, min_sessions: int = 2) -> DataFrame:
    """Last session as truth, earlier sessions as history, both aggregated per group."""
    tx = common.purchases(spark, data_dir)
    out = splits.session_holdout(tx, min_sessions)
    return common.as_customer_group(out).select(
        "customer_key", "group_id", "side", "amount", "last_ts", "n_lines")


def user_folds(spark: SparkSession, data_dir: str, n: int = 2, weights: list[float] | None = None,
               seed: int = 42) -> DataFrame:
    """Each customer in one of n weighted folds by a seeded hash of the key."""
    tx = common.purchases(spark, data_dir)
    folds = splits.user_folds(splits.user_line_counts(tx), n=n, weights=weights, seed=seed)
    return folds.select(F.col("user_key").alias("customer_key"), "fold", "n_lines")


def train_test_split(spark: SparkSession, data_dir: str, split: float = 0.1, seed: int = 42) -> DataFrame:
    """Customers split 90/10 into train and test, with their line and group counts."""
    tx = common.purchases(spark, data_dir)
    counts = tx.groupBy("user_key").agg(F.count(F.lit(1)).alias("n_lines"),
                                        F.count_distinct("item_key").alias("n_groups"))
    sides = splits.train_test_split(counts, split=split, seed=seed)
    return sides.select(F.col("user_key").alias("customer_key"), "side", "n_lines", "n_groups")


def user_item_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase indicators of every customer for every group of the catalog."""
    tx = common.purchases(spark, data_dir)
    return common.as_customer_group(features.user_item_binary(tx, common.catalog(tx)))


def department_column(name: str) -> str:
    """Column name of a department: lower case, runs of spaces and '&' become '_'."""
    return re.sub(r"[ &]+", "_", name.lower())


def departments(spark: SparkSession, data_dir: str) -> list[str]:
    """The departments of the fixed-size product group table, in group order."""
    groups = common.read_groups(spark, data_dir)
    rows = groups.groupBy("department").agg(F.min("group_id").alias("_first")) \
        .orderBy("_first").collect()
    return [r["department"] for r in rows]


def with_department(spark: SparkSession, data_dir: str, tx: DataFrame) -> DataFrame:
    groups = common.read_groups(spark, data_dir).select(
        F.col("group_id").alias("item_key"), "department")
    return tx.join(F.broadcast(groups), "item_key")


def user_item_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net spend per customer and department, one column per department, 0 when empty."""
    tx = common.purchases(spark, data_dir)
    names = departments(spark, data_dir)
    zero = F.lit(0).cast("decimal(22,2)")
    wide = features.user_item_pivot(with_department(spark, data_dir, tx), "department", names,
                                    F.sum("amount"), zero=zero)
    return wide.select(F.col("user_key").alias("customer_key"),
                       *[F.col(f"`{n}`").alias(department_column(n)) for n in names])


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """A wide per-session spend table turned into ranked long rows.

    The wide table has one row per customer and ts and one spend column per
    department; it is unpivoted and ranked within each (customer, ts) by
    spend, ties to the department name.
    """
    tx = common.purchases(spark, data_dir)
    names = departments(spark, data_dir)
    zero = F.lit(0).cast("decimal(22,2)")
    wide = with_department(spark, data_dir, tx).groupBy("user_key", "ts") \
        .pivot("department", names).agg(F.sum("amount"))
    wide = wide.select("user_key", "ts", *[F.coalesce(F.col(f"`{n}`"), zero).alias(n) for n in names])
    long = ranking.unpivot_scores(wide, ["user_key", "ts"], names, "department", "spend")
    ranked = ranking.rank_within(long, ["user_key", "ts"], "spend", "department")
    return ranked.select(F.col("user_key").alias("customer_key"), "ts", "department", "spend",
                         F.col("rank").cast("int"))


def next_session_examples(spark: SparkSession, data_dir: str, min_sessions: int = 3) -> DataFrame:
    """Example customers x catalog: history feature and last-session label flags."""
    tx = common.purchases(spark, data_dir)
    out = features.next_session_examples(tx, common.catalog(tx), min_sessions)
    return common.as_customer_group(out)


def interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines per group and customer, the input of matrix factorization."""
    tx = common.purchases(spark, data_dir)
    return common.as_customer_group(features.interaction_counts(tx)).select(
        "group_id", "customer_key", "n_lines", F.col("binary").cast("int"))


def rank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers' groups ranked by net spend, ties to the lower group id."""
    tx = common.purchases(spark, data_dir)
    scores = tx.groupBy("user_key", "item_key").agg(F.sum("amount").alias("score"))
    ranked = ranking.rank_within(scores, "user_key", "score", "item_key")
    return common.as_customer_group(ranked).select(
        "customer_key", "group_id", "score", F.col("rank").cast("int"))


def exclude_seen(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most popular groups each customer has not bought yet.

    Popularity (distinct buyers per group) is one global ranking of the
    catalog; every customer is paired with the catalog, the groups they have
    any line of are removed, and the best k remaining are kept.
    """
    tx = common.purchases(spark, data_dir)
    catalog = common.catalog(tx)
    popularity = tx.groupBy("item_key").agg(F.count_distinct("user_key").alias("popularity"))
    grid = features.catalog_grid(common.users_of(tx), catalog)
    unseen = ranking.exclude_seen(grid, tx)
    scored = unseen.join(F.broadcast(popularity), "item_key")
    top = ranking.rank_within(scored, "user_key", "popularity", "item_key", k=k)
    return common.as_customer_group(top).select(
        "customer_key", "group_id", "popularity", F.col("rank").cast("int"))
