"""Ingest: every distinct line lands once, in the clean table or the quarantine."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from nextbasket.plans import preparation
from nextbasket.sources import receipts
from nextbasket.sources.storage import run_folder


def test_each_line_lands_exactly_once(spark, data_root):
    odd = f"{data_root}/odd"
    out = run_folder(spark, "ingest-test")
    clean = preparation.ingest_receipt_lines(spark, odd, out_dir=out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    clean_ids = {r.line_id for r in clean.select("line_id").collect()}
    bad = {r.line_id: r.reason for r in quarantine.select("line_id", "reason").collect()}
    assert clean.count() == len(clean_ids) and quarantine.count() == len(bad)
    assert not clean_ids & set(bad)
    all_ids = {r[0] for r in duckdb.sql(f"SELECT DISTINCT line_id FROM '{odd}/receipt_lines.parquet'").fetchall()}
    assert clean_ids | set(bad) == all_ids
    assert set(bad.values()) <= {"null_key", "null_sku", "null_ts", "unknown_sku", "no_group"}
    reasons = dict(duckdb.sql(f"""
        SELECT line_id, CASE WHEN customer_key IS NULL THEN 'null_key' WHEN l.sku_id IS NULL THEN 'null_sku'
                             WHEN ts IS NULL THEN 'null_ts' WHEN p.sku_id IS NULL THEN 'unknown_sku'
                             WHEN p.group_id IS NULL THEN 'no_group' END
        FROM (SELECT DISTINCT * FROM '{odd}/receipt_lines.parquet') l
        LEFT JOIN '{odd}/products.parquet' p USING (sku_id)""").fetchall())
    assert all(reasons[i] == r for i, r in bad.items())
    assert all(reasons[i] is None for i in clean_ids)


def test_distinct_lines_leave_unrepeated_lines_in_place(spark):
    lines = spark.range(0, 4000, numPartitions=4).selectExpr("id AS line_id", "id div 1000 AS part", "concat('LC', id) AS customer_key")
    feed = lines.union(lines.where("line_id % 100 = 7")).union(lines.where("line_id = 7"))
    rows = receipts.distinct_lines(feed).select("line_id", "part", "customer_key", F.spark_partition_id().alias("at")).collect()
    assert sorted((r.line_id, r.part, r.customer_key) for r in rows) == [(i, i // 1000, f"LC{i}") for i in range(4000)]
    assert all(len({r.at for r in rows if r.part == p and r.line_id % 100 != 7}) <= 2 for p in range(4))


def test_repeated_lines_are_found_without_a_table_of_all_line_numbers(spark):
    lines = spark.range(0, 3000, numPartitions=3).selectExpr("nullif(id, 5) AS line_id")
    feed = lines.union(lines.where("line_id % 700 = 0")).union(lines.where("line_id = 0 OR line_id IS NULL"))
    found = receipts.repeated_numbers(feed)
    assert sorted(r.line_id for r in found.collect()) == [0, 700, 1400, 2100, 2800]
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
    assert receipts.distinct_lines(feed).count() == 3000
