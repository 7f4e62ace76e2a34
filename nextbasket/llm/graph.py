"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbasket.sources.storage import run_folder, write_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs at most its running tasks.
    """
    return write_table(df, run_folder(df.sparkSession, name))


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of the same type, in either direction; repeated
    links, self-links and nulls do no harm. Returns ``(node, component)`` for
    all nodes but the smallest of each component. Nodes are rewired to ever
    smaller neighbours in alternating large-star and small-star steps, which
    keeps the number of links from growing and needs few rounds even on chains.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    stars = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .where("u <> v").distinct(), "links")
    seen = None
    while True:
        mark = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == seen or mark[0] == 0:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = mark
        both = stars.union(stars.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = stored(small.union(low.select("u", "m")).distinct(), "links")
