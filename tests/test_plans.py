"""Plan-shape checks: no Python UDFs, pruned scans, no window over a whole table."""

from __future__ import annotations

import os

import pytest

from compare import data_root
from orderlens.plans import histograms, orders, reviews


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reviews.clean_reviews, orders.order_facts, orders.rollup_items,
     histograms.order_price_histogram],
)
def test_no_python_udf_in_plan(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_histogram_scan_reads_only_needed_columns(spark):
    plan = _plan(histograms.order_price_histogram(spark, os.path.join(data_root(), "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("product_id" not in s and "seller_id" not in s for s in scans)


def test_latest_review_uses_group_limit_not_global_sort(spark):
    plan = _plan(reviews.clean_reviews(spark, os.path.join(data_root(), "sf0.001")))
    assert "WindowGroupLimit" in plan
    assert "SinglePartition" not in plan
