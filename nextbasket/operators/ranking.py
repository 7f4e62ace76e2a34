"""Per-user ranking, top-k cuts and exclusions.

A rank filter on ``row_number`` plans as ``WindowGroupLimit``, which keeps
only the best k rows per key before and after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbasket.operators.bounded import sized_broadcast


def rank_within(df: DataFrame, by: str | list[str], sort_key: str | Column,
                tie: str | list[str], k: int | None = None, rank_col: str = "rank",
                descending: bool = True) -> DataFrame:
    """Unique 1-based rank per ``by`` by ``sort_key``; ties to the lower ``tie``.

    Nulls in ``sort_key`` rank last. With ``k`` only ranks 1..k are kept.
    """
    by = [by] if isinstance(by, str) else list(by)
    tie = [tie] if isinstance(tie, str) else list(tie)
    key = F.col(sort_key) if isinstance(sort_key, str) else sort_key
    order = key.desc_nulls_last() if descending else key.asc_nulls_last()
    w = Window.partitionBy(*by).orderBy(order, *[F.col(t).asc() for t in tie])
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def top_k(ranked: DataFrame, k: int, rank_col: str = "rank") -> DataFrame:
    """Keep each user's k best rows of an already ranked table."""
    return ranked.where(F.col(rank_col) <= k)


def mark_pairs(scored: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
    """``scored`` with a flag ``name``: whether ``pairs`` holds the row's (user, item).

    A user's items meet all their scores at once, by user alone, so scores
    that are already together by user are not shuffled again.
    """
    items = pairs.groupBy("user_key").agg(F.collect_set("item_key").alias("_items"))
    return scored.join(items, "user_key", "left") \
        .withColumn(name, F.coalesce(F.array_contains("_items", F.col("item_key")), F.lit(False))).drop("_items")


def exclude_seen(scored: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop (user, item) pairs present in ``seen`` (any amount); rank afterwards."""
    return mark_pairs(scored, seen, "_seen").where("NOT _seen").drop("_seen")


def exclude_items(scored: DataFrame, items: DataFrame) -> DataFrame:
    """Drop a caller's list of items from every user's candidates; rank afterwards."""
    return scored.join(sized_broadcast(items.select("item_key").distinct()), "item_key",
                       "left_anti")


def keep_users(scored_or_users: DataFrame, chosen: DataFrame) -> DataFrame:
    """Restrict to chosen users before any scoring work (a semi-join)."""
    return scored_or_users.join(chosen.select("user_key").distinct(), "user_key", "left_semi")


def unpivot_scores(wide: DataFrame, ids: list[str], columns: list[str], name_col: str,
                   value_col: str) -> DataFrame:
    """Turn one score column per item into long ``(ids..., name_col, value_col)`` rows."""
    return wide.unpivot(ids, columns, name_col, value_col)
