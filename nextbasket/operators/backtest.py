"""What was known of every user at the start of each month, worked out in one pass over the transactions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbasket.operators.bounded import sized_broadcast
from nextbasket.operators.encoding import BROADCAST_USERS
from nextbasket.sources.storage import materialize


@dataclass(frozen=True)
class MonthlyStates:
    """``items (month, user_key, item_key, bought, in_history, in_last)``: pairs of the time before a month.

    ``bought``: the user's amounts before the month do not sum to 0;
    ``in_history`` and ``in_last``: the same before and in the last session
    before the month, false for users with too few sessions for an example
    (``is_example``). ``truth (month, user_key, item_key)``: items of the first
    session in the month of users with earlier sessions.
    """
    items: DataFrame
    truth: DataFrame


def month_starts(tx: DataFrame) -> list[date]:
    """The first days of all months from the first to the last transaction."""
    first, last = tx.agg(F.min("ts"), F.max("ts")).first()
    if first is None:
        return []
    return [date(m // 12, m % 12 + 1, 1) for m in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]


def monthly_states(tx: DataFrame, months: list[date], min_sessions: int = 3) -> MonthlyStates:
    """States of ``tx (user_key, item_key, ts, amount)`` at the start of each of ``months``, at most a few dozen."""
    starts = [(m, F.lit(datetime(m.year, m.month, 1)).cast("timestamp_ntz")) for m in months]
    # A month of a user's sessions is one short row, and only these meet to give what was known at each start.
    sessions = tx.groupBy("user_key", "ts").agg(F.lit(1).alias("_one")).groupBy("user_key", F.trunc("ts", "month").alias("_month")) \
        .agg(F.count("*").alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    known = F.array(*(F.struct(
        F.lit(m).alias("month"), F.sum(F.when(F.col("_month") < F.lit(m), F.col("_n"))).alias("n"),
        F.max(F.when(F.col("_month") < F.lit(m), F.col("_last"))).alias("last"),
        F.min(F.when(F.col("_month") == F.lit(m), F.col("_first"))).alias("next")) for m in months))
    users = materialize(sessions.repartition("user_key").groupBy("user_key").agg(known.alias("_k"))
                        .select("user_key", F.explode("_k").alias("_k")).select("user_key", "_k.*").where("n > 0"))
    # Sums per session and item meet the few sessions that end or begin a month's view of a user.
    baskets = tx.groupBy("user_key", "ts", "item_key").agg(F.sum("amount").alias("amount"))
    last = baskets.join(users.select("user_key", F.col("last").alias("ts"), "month"), ["user_key", "ts"])
    # The last sessions' sums join the transactions as further rows. These are shuffled once, as they
    # are; a row for every month, which takes far more space, is only made where it is written.
    rows = tx.select("user_key", "item_key", "ts", "amount", F.lit(None).cast("date").alias("_ends")).union(
        last.select("user_key", "item_key", F.lit(None).cast(tx.schema["ts"].dataType), "amount", "month"))
    before = F.array(*(F.struct(
        F.lit(m).alias("month"), F.count_if(F.col("ts") < start).alias("n"), F.sum(F.when(F.col("ts") < start, F.col("amount"))).alias("sum"),
        F.sum(F.when(F.col("_ends") == F.lit(m), F.col("amount"))).alias("last")) for m, start in starts))
    sums = rows.repartition("user_key", "item_key").groupBy("user_key", "item_key").agg(before.alias("_b")) \
        .select("user_key", "item_key", F.explode("_b").alias("_b")).select("user_key", "item_key", "_b.*").where("n > 0")
    # Sessions only add up, so a user is an example in every month from the first one on.
    examples = users.groupBy("user_key").agg(F.min(F.when(F.col("n") > min_sessions, F.col("month"))).alias("_from"))
    is_example, in_last = F.coalesce(F.col("month") >= F.col("_from"), F.lit(False)), F.coalesce("last", F.lit(0))
    items = sums.join(sized_broadcast(examples, BROADCAST_USERS), "user_key").select(
        "month", "user_key", "item_key", is_example.alias("is_example"), (F.col("sum") != 0).alias("bought"),
        (is_example & (F.col("sum") - in_last != 0)).alias("in_history"), (is_example & (in_last != 0)).alias("in_last"))
    truth = baskets.join(users.where("next IS NOT NULL").select("month", "user_key", F.col("next").alias("ts")), ["user_key", "ts"]) \
        .select("month", "user_key", "item_key")
    return MonthlyStates(items, truth)
