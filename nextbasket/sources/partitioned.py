"""A transaction store partitioned by calendar month of the receipt time.

Jobs that need only a time range read just the month folders that cover it:
the filter on the partition column prunes every other folder before any file
is opened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH = "month"


def month_of(ts_col: str = "ts"):
    """The month of a timestamp as text ``YYYY-MM``."""
    return F.date_format(F.col(ts_col), "yyyy-MM")


def write_by_month(df: DataFrame, path: str, ts_col: str = "ts") -> None:
    """Write ``df`` under ``path/month=YYYY-MM/`` by the month of ``ts_col``.

    Rows are dealt to tasks by ranges of time, so each task writes few files
    and a large month is written by several tasks.
    """
    with_month = df.withColumn(MONTH, month_of(ts_col))
    with_month.repartitionByRange(MONTH, ts_col).write.mode("overwrite").partitionBy(MONTH).parquet(path)


def read_months(spark: SparkSession, path: str, months: list[str]) -> DataFrame:
    """The rows of the given months only (partition pruning); ``month`` stays a string."""
    df = spark.read.option("basePath", path).parquet(path)
    df = df.withColumn(MONTH, F.col(MONTH).cast("string"))
    return df.where(F.col(MONTH).isin(months))


def months_between(start: dt.datetime, end: dt.datetime) -> list[str]:
    """Every ``YYYY-MM`` touched by the half-open range ``[start, end)``."""
    months, y, m = [], start.year, start.month
    last = end - dt.timedelta(microseconds=1)
    while (y, m) <= (last.year, last.month):
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months
