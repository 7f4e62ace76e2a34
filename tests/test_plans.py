"""Plan shapes: top-k cuts plan as WindowGroupLimit, no row-at-a-time Python, no cross joins."""

from __future__ import annotations

import pytest

from nextbasket.plans import common, content, naive_bayes, preparation
from nextbasket.sources import receipts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [naive_bayes.exclude_items, preparation.exclude_seen,
                                 content.content_recommend])
def test_top_k_keeps_k_rows_per_key_before_the_shuffle(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_the_needed_columns(spark, sf001):
    tx = receipts.to_transactions(common.clean(spark, sf001))
    plan = _plan(tx)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "receipt_lines" in line]
    assert scans and all("loaded_at" not in s and "quantity" not in s for s in scans)
