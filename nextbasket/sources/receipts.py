"""The receipt feed: schema, validation, quarantine and the purchase table.

The till feed delivers some lines twice (exact copies with the same
``line_id``), lines without a loyalty card, and lines with missing or unknown
products. Every job reads purchases through :func:`split_feed`, so all of
them agree on which lines count:

- each ``line_id`` counts once;
- a line is a purchase when ``customer_key``, ``sku_id`` and ``ts`` are set
  and the SKU is in the catalog with a product group;
- a missing amount reads as 0.00; returns (negative amounts), free items,
  late lines and the shared house card are ordinary purchases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextbasket.operators.bounded import sized_broadcast
from nextbasket.sources.storage import materialize

RECEIPT_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("receipt_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("customer_key", T.StringType()),
    T.StructField("sku_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("amount", T.DecimalType(12, 2)),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Columns of the clean purchase table, in order.
CLEAN_COLUMNS = ["line_id", "receipt_id", "store_id", "customer_key", "sku_id",
                 "group_id", "ts", "quantity", "amount", "loaded_at"]

# Quarantine reasons, checked in this order; the first that applies is kept.
QUARANTINE_REASONS = ["null_key", "null_sku", "null_ts", "unknown_sku", "no_group"]

# Bits of the map that tells which lines may be repeated: 4 MB, however many
# lines there are. A fuller map only lets more lines be compared.
SLOTS = 1 << 25


def zero_amount() -> Column:
    """0.00 as the amount type, the value of a missing amount."""
    return F.lit(0).cast(T.DecimalType(12, 2))


def read_receipt_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed with its fixed schema (no inference)."""
    return spark.read.schema(RECEIPT_LINE_SCHEMA).parquet(path)


def repeated_numbers(lines: DataFrame) -> DataFrame:
    """``(line_id)``: the line numbers that occur more than once.

    Nearly all numbers differ, so counting them by key would fill large hash
    tables for nothing. Each task sorts its share of the numbers instead,
    which takes 8 bytes a line.
    """
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [batch.column(0).to_numpy() for batch in batches]
        if columns:
            numbers = np.concatenate(columns)
            numbers.sort()
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(numbers[1:][numbers[1:] == numbers[:-1]]))], ["line_id"])

    return lines.where("line_id IS NOT NULL").select("line_id").repartition("line_id").mapInArrow(repeated, "line_id long")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Count each line_id once; repeats are exact copies of the whole row.

    Few lines are delivered twice, so only those that may be are shuffled. The
    others stay next to the rest of their receipt, where they take little
    space and are summed before they travel.
    """
    slot = F.pmod(F.xxhash64("line_id"), F.lit(SLOTS))
    repeated = repeated_numbers(lines).select(slot.alias("_slot"))
    marks = materialize(repeated.groupBy(F.expr("_slot div 64").alias("_word"))
                        .agg(F.expr("bit_or(shiftleft(1L, cast(_slot % 64 AS int)))").alias("_bits")))
    marked = lines.withColumn("_slot", slot).withColumn("_word", F.expr("_slot div 64")) \
        .join(F.broadcast(marks), "_word", "left") \
        .withColumn("_may_repeat", F.expr("line_id IS NULL OR coalesce(getbit(_bits, cast(_slot % 64 AS int)) = 1, false)"))
    once, others = (marked.where(which).select(lines.columns) for which in ("NOT _may_repeat", "_may_repeat"))
    return once.unionByName(others.dropDuplicates(["line_id"]))


def quarantine_reason(known_sku: Column, require_customer: bool = True) -> Column:
    """The first reason that makes a line invalid, or null for a valid line."""
    checks = [(F.col("sku_id").isNull(), "null_sku"),
              (F.col("ts").isNull(), "null_ts"),
              (known_sku.isNull(), "unknown_sku"),
              (F.col("group_id").isNull(), "no_group")]
    if require_customer:
        checks.insert(0, (F.col("customer_key").isNull(), "null_key"))
    reason = F.when(checks[0][0], checks[0][1])
    for condition, name in checks[1:]:
        reason = reason.when(condition, name)
    return reason


def classify_lines(lines: DataFrame, products: DataFrame,
                   require_customer: bool = True) -> DataFrame:
    """Distinct lines with their product group and a quarantine ``reason``.

    ``reason`` is null for a valid line. With ``require_customer=False`` a line
    without a card is valid (turnover counts sales without a card).
    """
    skus = products.select("sku_id", "group_id", F.lit(True).alias("_known_sku"))
    joined = distinct_lines(lines).join(sized_broadcast(skus), "sku_id", "left")
    reason = quarantine_reason(F.col("_known_sku"), require_customer)
    return joined.withColumn("reason", reason).drop("_known_sku")


def clean_lines(lines: DataFrame, products: DataFrame,
                require_customer: bool = True) -> DataFrame:
    """The clean purchase table: valid distinct lines, amount null read as 0."""
    valid = lines
    if require_customer:
        valid = valid.where(F.col("customer_key").isNotNull())
    valid = valid.where(F.col("sku_id").isNotNull() & F.col("ts").isNotNull())
    skus = products.where(F.col("group_id").isNotNull()).select("sku_id", "group_id")
    joined = distinct_lines(valid).join(sized_broadcast(skus), "sku_id", "inner")
    return joined.select(*[
        F.coalesce(F.col("amount"), zero_amount()).alias("amount") if c == "amount" else F.col(c)
        for c in CLEAN_COLUMNS])


def to_transactions(clean: DataFrame, item: str = "group_id") -> DataFrame:
    """Project clean lines onto the generic transaction columns.

    ``(user_key, item_key, ts, amount, seq)``: the card number, the item
    (product group by default, or ``sku_id``), the receipt time, the amount
    and the line number, which orders lines that share a time.
    """
    return clean.select(
        F.col("customer_key").alias("user_key"),
        F.col(item).alias("item_key"),
        "ts", "amount",
        F.col("line_id").alias("seq"))


def purchases(spark: SparkSession, lines_path: str, products_path: str,
              item: str = "group_id") -> DataFrame:
    """Read the feed and catalog and return purchases as transactions."""
    from nextbasket.sources.catalog import read_products
    lines = read_receipt_lines(spark, lines_path)
    products = read_products(spark, products_path)
    return to_transactions(clean_lines(lines, products), item=item)
