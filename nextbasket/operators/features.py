"""User x item features: sums, indicators, pivots, counts, next-session examples.

Matrices are kept long, ``(user_key, item_key, value)``. Where the whole
catalog must appear for every user, the catalog comes from the item
dictionary (dense ids 0..n-1) and each user row is expanded with
``explode(sequence(0, n-1))``: output grows linearly with users, and only a
catalog-sized table is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbasket.operators.bounded import checked_size, sized_broadcast
from nextbasket.operators.splits import HISTORY, TRUTH, last_session_split

MAX_CATALOG = 200_000


def aggregate_user_item(tx: DataFrame, measures: tuple[str, ...] = ("amount",)) -> DataFrame:
    """One row per user and item: measures summed, latest ``ts``, row count."""
    return tx.groupBy("user_key", "item_key").agg(
        *[F.sum(m).alias(m) for m in measures],
        F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_lines"))


def interaction_counts(tx: DataFrame) -> DataFrame:
    """Rows per item and user (amount ignored), the input of factorization."""
    return tx.groupBy("item_key", "user_key").agg(
        F.count(F.lit(1)).alias("n_lines"), F.lit(1).alias("binary"))


def net_bought(tx: DataFrame) -> DataFrame:
    """Pairs whose summed amount is non-zero (the training rule)."""
    return tx.groupBy("user_key", "item_key").agg(F.sum("amount").alias("_net")) \
        .where(F.col("_net") != 0).select("user_key", "item_key")


def any_line_bought(tx: DataFrame) -> DataFrame:
    """Pairs with at least one row of non-zero amount (the scoring rule)."""
    return tx.where(F.col("amount") != 0).select("user_key", "item_key").distinct()


def catalog_grid(users: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every user of ``users`` with every item of the dictionary ``catalog``.

    ``catalog`` is ``(item_key, item_id)`` with dense ids 0..n-1.
    """
    n = checked_size(catalog, MAX_CATALOG, "item catalog")
    grid = users.select("user_key").withColumn(
        "item_id", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return grid.join(F.broadcast(catalog.select("item_id", "item_key")), "item_id") \
        .select("user_key", "item_key")


def user_item_binary(tx: DataFrame, catalog: DataFrame) -> DataFrame:
    """Indicator matrix over the whole catalog for every user of ``tx``.

    ``bought``: the user's amounts for the item sum to non-zero (training
    rule); ``bought_any_line``: at least one row is non-zero (scoring rule).
    """
    cells = tx.groupBy("user_key", "item_key").agg(
        (F.sum("amount") != 0).alias("bought"),
        F.bool_or(F.col("amount") != 0).alias("bought_any_line"))
    grid = catalog_grid(tx.select("user_key").distinct(), catalog)
    return grid.join(cells, ["user_key", "item_key"], "left").select(
        "user_key", "item_key",
        F.coalesce("bought", F.lit(False)).alias("bought"),
        F.coalesce("bought_any_line", F.lit(False)).alias("bought_any_line"))


def user_item_pivot(tx: DataFrame, column: str, values: list, agg: Column,
                    zero: Column | None = None) -> DataFrame:
    """Wide matrix: one row per user, one column per value of ``column``.

    ``agg`` is any aggregate Column (or a grouped-aggregate pandas UDF applied
    to a column); the pivot values are passed explicitly so that the planner
    never collects them, and empty cells become ``zero``.
    """
    wide = tx.groupBy("user_key").pivot(column, values).agg(agg)
    if zero is None:
        return wide
    return wide.select("user_key", *[F.coalesce(F.col(f"`{v}`"), zero).alias(str(v))
                                     for v in values])


def next_session_sets(tx: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Next-basket examples as sets: ``(user_key, item_key, in_history, in_last)``.

    Examples are users with more than ``min_sessions`` sessions. An item is
    in the history (features) when its summed amount over earlier sessions is
    non-zero, and in the last session (labels) when its summed amount there
    is non-zero. Every item an example user has a row for is returned, so
    the distinct users of the result are exactly the examples.
    """
    split = last_session_split(tx, min_sessions)
    sums = split.groupBy("user_key", "item_key").agg(
        F.sum(F.when(F.col("side") == HISTORY, F.col("amount"))).alias("_hist"),
        F.sum(F.when(F.col("side") == TRUTH, F.col("amount"))).alias("_last"))
    return sums.select(
        "user_key", "item_key",
        F.coalesce(F.col("_hist") != 0, F.lit(False)).alias("in_history"),
        F.coalesce(F.col("_last") != 0, F.lit(False)).alias("in_last"))


def example_users(tx: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Users with more than ``min_sessions`` sessions."""
    return tx.groupBy("user_key").agg(F.count_distinct("ts").alias("_n")) \
        .where(F.col("_n") > min_sessions).select("user_key")


def next_session_examples(tx: DataFrame, catalog: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Every example user with every catalog item: ``feature`` and ``label`` flags."""
    sets = next_session_sets(tx, min_sessions)
    grid = catalog_grid(example_users(tx, min_sessions), catalog)
    return grid.join(sets, ["user_key", "item_key"], "left").select(
        "user_key", "item_key",
        F.coalesce("in_history", F.lit(False)).alias("feature"),
        F.coalesce("in_last", F.lit(False)).alias("label"))


def restrict_to_catalog(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep pairs whose item is in the catalog (catalog broadcast after a size check)."""
    return pairs.join(sized_broadcast(catalog.select("item_key")), "item_key", "left_semi")
