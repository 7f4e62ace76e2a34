"""Reproducible pseudo-random numbers that do not depend on partitioning.

``rand(seed)`` changes with the number and order of partitions, so splits
and random holdouts instead hash the text ``"<seed>:<key>"`` with MD5 and
read its first 8 hexadecimal digits as an unsigned 32-bit integer. The same
value is easy to reproduce in any SQL engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def seeded_hash_int(seed: int, key: Column | str) -> Column:
    """First 8 hex digits of md5("seed:key") as an unsigned integer (a long)."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def seeded_unit_hash(seed: int, key: Column | str) -> Column:
    """The same hash scaled into [0, 1) by dividing by 2^32."""
    return seeded_hash_int(seed, key).cast("double") / F.lit(TWO_POW_32)
