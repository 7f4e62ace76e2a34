"""Dense integer ids for users and items, and the way back to raw keys.

Models index users and items by dense 0-based ids in order of first
appearance. A global ``row_number`` would run on a single partition, so the
numbering is distributed: range-partition the keys by their first appearance,
number rows inside each partition, and add the sizes of the partitions
before it (the same idea as ``zipWithIndex``, kept on DataFrames).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextbasket.operators.bounded import sized_broadcast
from nextbasket.sources.storage import materialize

MAX_INT_ID = 2**31 - 1


# Up to this many keys are numbered in a single task; larger tables in parallel.
SMALL_DICTIONARY = 100_000
# A user dictionary of this size takes about 50 MB in memory.
BROADCAST_USERS = 500_000


def dense_index(df: DataFrame, order_cols: list[str], id_col: str,
                num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 0..n-1 following ``order_cols``, which must be a total order.

    A table of at most ``SMALL_DICTIONARY`` rows (a product catalog) is
    numbered by one ordered window in a single task. Larger tables are spread
    over ``num_partitions`` range partitions (default: the
    session's shuffle partitions); only one row per partition reaches the
    driver, to compute the offsets. The numbered table is checkpointed so a
    lost executor cannot renumber it.
    """
    spark = df.sparkSession
    df = materialize(df)
    if df.limit(SMALL_DICTIONARY + 1).count() <= SMALL_DICTIONARY:
        w = Window.orderBy(*order_cols)
        return materialize(df.select(*df.columns, (F.row_number().over(w) - 1).cast("int").alias(id_col)))
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols)
    tagged = materialize(ordered.select(
        "*", F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid")))
    sizes = tagged.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_base"))
    offsets, running = [], 0
    for row in sorted(sizes.collect(), key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], row["_base"], running))
        running += row["_n"]
    if running > MAX_INT_ID:
        raise ValueError(f"{running} keys do not fit 32-bit ids")
    offset_df = spark.createDataFrame(offsets, "_pid int, _base long, _offset long")
    numbered = tagged.join(F.broadcast(offset_df), "_pid")
    return numbered.select(
        *[c for c in df.columns],
        (F.col("_offset") + F.col("_mid") - F.col("_base")).cast("int").alias(id_col))


def build_dictionary(tx: DataFrame, key: str, id_col: str,
                     order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    """Number the distinct values of ``key`` by their first ``order`` in ``tx``.

    Returns ``(key, id_col)``. Ties on the first appearance fall back to the
    key itself, so the numbering never depends on row order.
    """
    firsts = tx.groupBy(key).agg(F.min(F.struct(*order)).alias("_first"))
    flat = firsts.select(key, *[F.col(f"_first.{c}").alias(f"_first_{c}") for c in order])
    numbered = dense_index(flat, [f"_first_{c}" for c in order] + [key], id_col)
    return numbered.select(key, id_col)


def user_dictionary(tx: DataFrame) -> DataFrame:
    """``(user_key, user_id)`` by each user's earliest (ts, seq)."""
    return build_dictionary(tx, "user_key", "user_id")


def item_dictionary(tx: DataFrame) -> DataFrame:
    """``(item_key, item_id)`` by each item's earliest (ts, seq): the catalog."""
    return build_dictionary(tx, "item_key", "item_id")


def encode(tx: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Replace raw keys by ids; other columns are kept, no row is added or lost.

    The item dictionary is catalog-sized and broadcast after a size check.
    The user dictionary grows with the data: up to ``BROADCAST_USERS`` it is
    broadcast too, which leaves the transactions where they are, and beyond
    that it is shuffle-joined (adaptive execution splits the partition of a
    very active user).
    """
    joined = tx.join(sized_broadcast(users, BROADCAST_USERS), "user_key", "inner").join(sized_broadcast(items), "item_key", "inner")
    rest = [c for c in tx.columns if c not in ("user_key", "item_key")]
    return joined.select("user_id", "item_id", *rest)


def restrict_users(users: DataFrame, kept: DataFrame) -> DataFrame:
    """Users of the dictionary that appear in ``kept``; ids are not renumbered."""
    return users.join(kept.select("user_key").distinct(), "user_key", "left_semi")


def decode(encoded: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Map ``user_id``/``item_id`` back to ``user_key``/``item_key``."""
    joined = encoded.join(users, "user_id", "inner").join(sized_broadcast(items), "item_id", "inner")
    rest = [c for c in encoded.columns if c not in ("user_id", "item_id")]
    return joined.select("user_key", "item_key", *rest)
