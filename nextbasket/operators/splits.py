"""Train/test splits of transactions: leave-k-out, session holdout, user folds.

Splits work per user, and one user (a shared card) can hold a large share of
all rows. None of these operators brings a user's rows to one task:
per-user statistics are aggregations with map-side combine, and the rows of
the busiest users meet them again through a broadcast, where they lie.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextbasket.functions.hashing import seeded_hash_int, seeded_unit_hash
from nextbasket.operators.encoding import BROADCAST_USERS
from nextbasket.sources.storage import materialize

HISTORY, TRUTH = "history", "truth"
# Users whose statistics are broadcast when there are too many for all of them; any other user has at most one row in so many.
BUSIEST_USERS = 1000


def join_user_stats(tx: DataFrame, stats: DataFrame) -> DataFrame:
    """Rows of ``tx`` with the columns of ``stats (user_key, n_lines, ...)``; users without statistics go.

    Up to ``BROADCAST_USERS`` users, no row is shuffled; beyond that, those of
    the ``BUSIEST_USERS`` users with the most lines are not.
    """
    stats = materialize(stats)
    if stats.limit(BROADCAST_USERS + 1).count() <= BROADCAST_USERS:
        return tx.join(F.broadcast(stats), "user_key")
    busiest = F.broadcast(stats.orderBy(F.col("n_lines").desc(), "user_key").limit(BUSIEST_USERS))
    others = tx.join(busiest.select("user_key"), "user_key", "left_anti")
    return tx.join(busiest, "user_key").unionByName(others.join(stats, "user_key"))


def user_line_counts(tx: DataFrame) -> DataFrame:
    """``(user_key, n_lines)``: rows per user (not distinct items)."""
    return tx.groupBy("user_key").agg(F.count(F.lit(1)).alias("n_lines"))


def filter_min_history(tx: DataFrame, min_hist: int = 3, k: int = 1) -> DataFrame:
    """Users with at least ``min_hist + k`` rows, with their row count."""
    return user_line_counts(tx).where(F.col("n_lines") >= min_hist + k)


def _last_k_threshold(keyed: DataFrame, k: int) -> DataFrame:
    """Per user, the k-th largest ``_key`` (the smallest key still held out)."""
    if k == 1:
        return keyed.groupBy("user_key").agg(F.max("_key").alias("_threshold"))
    w = Window.partitionBy("user_key").orderBy(F.col("_key").desc())
    top = keyed.select("user_key", "_key", F.row_number().over(w).alias("_rn")) \
        .where(F.col("_rn") <= k)
    return top.groupBy("user_key").agg(F.min("_key").alias("_threshold"))


def leave_k_out(tx: DataFrame, k: int = 1, min_hist: int = 3,
                time_aware: bool = True, seed: int = 42) -> DataFrame:
    """Hold out k rows per eligible user; adds ``side`` (history or truth).

    Eligible users have at least ``min_hist + k`` rows. With ``time_aware``
    the last k rows by ``(ts, seq)`` are held out (they may share a session
    with history rows); otherwise the k rows with the largest seeded hash of
    ``seq``, which does not depend on partitioning or row order.
    """
    if time_aware:
        key = F.struct(F.col("ts").alias("a"), F.col("seq").alias("b"))
    else:
        key = F.struct(seeded_hash_int(seed, "seq").alias("a"), F.col("seq").alias("b"))
    keyed = tx.withColumn("_key", key)
    if k == 1:
        stats = keyed.groupBy("user_key").agg(F.count(F.lit(1)).alias("n_lines"),
                                              F.max("_key").alias("_threshold"))
    else:
        stats = user_line_counts(tx).join(_last_k_threshold(keyed, k), "user_key")
    stats = stats.where(F.col("n_lines") >= min_hist + k)
    joined = join_user_stats(keyed, stats)
    side = F.when(F.col("_key") >= F.col("_threshold"), TRUTH).otherwise(HISTORY)
    return joined.withColumn("side", side).drop("_key", "_threshold", "n_lines")


def _is_temporal(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType,
                      (T.TimestampType, T.TimestampNTZType, T.DateType))


def session_index(tx: DataFrame) -> DataFrame:
    """One row per user and session (distinct ``ts``), numbered in time order.

    Returns ``(user_key, ts, session_no, n_sessions, n_lines)``. For time
    columns the numbering is two-level: sessions are counted per user and day,
    the days get running offsets, and sessions are numbered inside their day,
    so no single task ever holds all sessions of a very active user.
    """
    sessions = tx.groupBy("user_key", "ts").agg(F.count(F.lit(1)).alias("n_lines"))
    if not _is_temporal(tx, "ts"):
        w = Window.partitionBy("user_key").orderBy("ts")
        return sessions.select(
            "user_key", "ts",
            F.row_number().over(w).alias("session_no"),
            F.count(F.lit(1)).over(Window.partitionBy("user_key")).alias("n_sessions"),
            "n_lines")
    day = F.to_date("ts")
    per_day = sessions.groupBy("user_key", day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    by_user = Window.partitionBy("user_key")
    before = by_user.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        "user_key", "_day",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(by_user).alias("n_sessions"))
    local = Window.partitionBy("user_key", "_day").orderBy("ts")
    numbered = sessions.withColumn("_day", day) \
        .withColumn("_local", F.row_number().over(local))
    joined = numbered.join(offsets, ["user_key", "_day"])
    return joined.select(
        "user_key", "ts",
        (F.col("_offset") + F.col("_local")).cast("int").alias("session_no"),
        F.col("n_sessions").cast("int").alias("n_sessions"),
        "n_lines")


def session_stats(tx: DataFrame) -> DataFrame:
    """``(user_key, n_sessions, last_ts)``: distinct times and the latest one."""
    return tx.groupBy("user_key").agg(
        F.count_distinct("ts").alias("n_sessions"), F.max("ts").alias("last_ts"))


def last_session_split(tx: DataFrame, min_sessions: int = 2) -> DataFrame:
    """Rows of users with more than ``min_sessions`` sessions, with ``side``.

    The rows at the user's largest ``ts`` are the truth, all earlier rows the
    history. The bound is strict, as in the session holdout.
    """
    stats = tx.groupBy("user_key").agg(
        F.count_distinct("ts").alias("_n_sessions"), F.max("ts").alias("_last_ts"), F.count(F.lit(1)).alias("n_lines")) \
        .where(F.col("_n_sessions") > min_sessions)
    joined = join_user_stats(tx, stats)
    side = F.when(F.col("ts") == F.col("_last_ts"), TRUTH).otherwise(HISTORY)
    return joined.withColumn("side", side).drop("_n_sessions", "_last_ts", "n_lines")


def session_holdout(tx: DataFrame, min_sessions: int = 2,
                    measures: tuple[str, ...] = ("amount",)) -> DataFrame:
    """Last session as truth, earlier sessions as history, aggregated per item.

    Returns ``(user_key, item_key, side, <measures summed>, last_ts, n_lines)``:
    measures are summed, times are never summed (the latest is kept).
    """
    split = last_session_split(tx, min_sessions)
    aggs = [F.sum(m).alias(m) for m in measures]
    return split.groupBy("user_key", "item_key", "side").agg(
        *aggs, F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n_lines"))


def fold_of(h: Column, weights: list[float] | None, n: int) -> Column:
    """Smallest fold f with h < s_f, s being the cumulative scaled weights."""
    weights = list(weights) if weights else [1.0] * n
    if len(weights) != n or any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be n non-negative numbers with a positive sum")
    total = math.fsum(weights)
    bounds = [math.fsum(weights[:f + 1]) / total for f in range(n)]
    bounds[-1] = 1.0
    expr = F.when(h < F.lit(bounds[0]), F.lit(0))
    for f in range(1, n):
        expr = expr.when(h < F.lit(bounds[f]), F.lit(f))
    return expr.otherwise(F.lit(n - 1))


def user_folds(users: DataFrame, n: int = 2, weights: list[float] | None = None,
               seed: int = 42) -> DataFrame:
    """Assign each user to one of n folds by a seeded hash; all rows of a user get the same fold.

    Fold sizes only approximate the weights, and a fold may be empty.
    """
    h = seeded_unit_hash(seed, "user_key")
    return users.withColumn("fold", fold_of(h, weights, n).cast("int"))


def train_test_split(users: DataFrame, split: float = 0.1, seed: int = 42) -> DataFrame:
    """Users with ``side`` = train (weight 1 - split) or test (weight split)."""
    folds = user_folds(users, n=2, weights=[1.0 - split, split], seed=seed)
    return folds.withColumn("side", F.when(F.col("fold") == 0, "train").otherwise("test")) \
        .drop("fold")
