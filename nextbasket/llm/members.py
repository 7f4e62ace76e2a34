"""Keep rows out of a shuffle that a join would drop or leave unchanged anyway."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the membership map: 4 MB, whatever the number of keys. A fuller map only lets more rows through.
SLOTS, BUCKET = 1 << 25, 32768


def split_by_membership(table: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Part ``table`` into rows whose ``key`` may be in the only column of ``keys``, and rows where it surely is not.

    Wide rows of the second part need no join with ``keys``. Null keys are in
    the second part.
    """
    slot = lambda c: F.pmod(F.xxhash64(F.col(c).cast("long")), F.lit(SLOTS))
    marks = keys.select(slot(keys.columns[0]).alias("_slot")).groupBy(F.expr(f"_slot div {BUCKET}").alias("_bucket")) \
        .agg(F.expr(f"bitmap_construct_agg(_slot % {BUCKET})").alias("_bits"))
    marked = table.withColumn("_slot", slot(key)).withColumn("_bucket", F.expr(f"_slot div {BUCKET}")) \
        .join(F.broadcast(marks), "_bucket", "left")
    byte = F.conv(F.hex(F.substr("_bits", F.expr(f"cast(_slot % {BUCKET} div 8 + 1 AS int)"), F.lit(1))), 16, 10).cast("int")
    may = F.floor(byte / F.pow(F.lit(2), F.col("_slot") % 8)) % 2 == 1
    marked = marked.withColumn("_may", F.coalesce(may & F.col(f"`{key}`").isNotNull(), F.lit(False)))
    names = [F.col(f"`{c}`") for c in table.columns]
    return marked.where("_may").select(names), marked.where("NOT _may").select(names)
