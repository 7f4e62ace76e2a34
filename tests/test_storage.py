"""Stored rows leave neither shuffle files nor changed settings behind."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from nextbasket.sources import storage


def shuffle_files(spark) -> set[Path]:
    local = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {f for folder in local for f in Path(folder).rglob("shuffle_*")}


@pytest.mark.parametrize("store", [storage.materialize, lambda df: storage.write_table(df, storage.run_folder(df.sparkSession, "test"))])
def test_stored_rows_leave_no_shuffle_files(spark, store):
    before = shuffle_files(spark)
    rows = store(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count())
    for _ in range(100):  # Spark deletes them in the background
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert sorted(r["count"] for r in rows.collect()) == [142] * 1 + [143] * 6


def test_settings_come_back_after_writes_at_once(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = {k: spark.conf.get(k) for k in storage.WRITE_CONF}
    spark.conf.set(key, "12345678")
    try:
        with ThreadPoolExecutor(4) as pool:
            sizes = list(pool.map(lambda n: storage.materialize(spark.range(n).distinct()).count(), range(1, 9)))
        assert sizes == list(range(1, 9))
        assert {k: spark.conf.get(k) for k in storage.WRITE_CONF} == before | {key: "12345678"}
    finally:
        spark.conf.set(key, before[key])
