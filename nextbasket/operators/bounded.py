"""Broadcast only what is proven small.

A broadcast copies a table to every executor, so it must not grow with the
data. :func:`sized_broadcast` counts the rows first and only then marks the
table for broadcast; above the limit the join stays a shuffle join, which
adaptive execution may still turn into a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Catalog-sized tables (product groups, SKUs, weight grids) stay far below this.
DEFAULT_MAX_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checked_size(df: DataFrame, max_rows: int, what: str) -> int:
    """Row count of a table that is about to be held whole; raises above ``max_rows``."""
    n = df.limit(max_rows + 1).count()
    if n > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; use the distributed variant")
    return n
