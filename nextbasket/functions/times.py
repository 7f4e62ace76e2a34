"""Store-local times as column values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_time(value: dt.datetime) -> Column:
    """``value`` as a time without a zone, so that filters on such columns reach the Parquet scan."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
