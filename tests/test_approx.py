"""Approximate summaries stay within their error bounds of brute-force answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import data_root
from orderlens.functions.timestamps import elapsed_days, month_start, parse_iso_time
from orderlens.plans import approx, profiling
from orderlens.plans.orders import rollup_order_lines
from orderlens.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_buyers_by_state_within_5_percent(spark, folder):
    got = {r.customer_state: r for r in approx.approx_buyers_by_state(spark, folder).collect()}
    c = read_table(spark, folder, "customers").where(F.col("customer_state").isNotNull())
    exact = c.groupBy("customer_state").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_unique_id").alias("d"))
    rows = exact.collect()
    assert set(got) == {r.customer_state for r in rows}
    for r in rows:
        assert got[r.customer_state].customer_rows == r.n
        assert abs(got[r.customer_state].buyers - r.d) <= 0.05 * r.d


def test_buyers_per_month_within_5_percent(spark, folder):
    got = {r.month: r for r in approx.approx_buyers_per_month(spark, folder).collect()}
    o = read_table(spark, folder, "shop_orders").select(
        "customer_id", month_start(parse_iso_time("order_purchase_timestamp")).alias("month"))
    c = read_table(spark, folder, "customers")
    exact = (o.join(c, "customer_id").where(F.col("month").isNotNull()).groupBy("month")
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_unique_id").alias("d")).collect())
    assert set(got) == {r.month for r in exact}
    for r in exact:
        assert got[r.month].orders == r.n and abs(got[r.month].buyers - r.d) <= 0.05 * r.d


def _rank_ok(values, v, p, tol):
    """Some position of ``v`` in sorted ``values`` lies within ``tol`` of rank ``p * n``."""
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - tol <= p * n <= hi + tol


def test_delivery_quantiles_rank_bound(spark, folder):
    got = approx.approx_delivery_days_quantiles(spark, folder).collect()
    o = read_table(spark, folder, "shop_orders")
    pt = parse_iso_time("order_purchase_timestamp")
    rows = o.select(month_start(pt).alias("m"), elapsed_days(pt, parse_iso_time("order_delivered_customer_date")).alias("d")) \
        .where(F.col("m").isNotNull() & F.col("d").isNotNull()).collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r.m, []).append(r.d)
    assert {r.month for r in got} == set(by_month)
    for r in got:
        vals = sorted(by_month[r.month])
        assert r.delivered == len(vals)
        assert _rank_ok(vals, r.p50, 0.5, 0.01 * len(vals) + 1)
        assert _rank_ok(vals, r.p90, 0.9, 0.01 * len(vals) + 1)


def test_price_percentiles_monotone_and_in_rank(spark, folder):
    got = sorted(approx.approx_order_price_percentiles(spark, folder).collect())
    totals = sorted(r.price for r in rollup_order_lines(read_table(spark, folder, "order_items")).collect())
    assert [r.percentile for r in got] == list(range(1, 100))
    assert all(a.value <= b.value for a, b in zip(got, got[1:]))
    for r in got:
        assert _rank_ok(totals, r.value, r.percentile / 100, 0.005 * len(totals) + 1)


def test_top_products_thresholds(spark, folder):
    got = {r.product_id: r.lines for r in approx.approx_top_products(spark, folder).collect()}
    items = read_table(spark, folder, "order_items")
    n = items.count()
    exact = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    for p, c in exact.items():
        if c >= 0.005 * n:
            assert p in got
        if c < 0.004 * n:
            assert p not in got
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.001 * n


def test_describe_numeric_approx_matches_exact_stats(spark, folder):
    a = {(r.table_name, r.column_name): r for r in profiling.describe_numeric_approx(spark, folder).collect()}
    e = {(r.table_name, r.column_name): r for r in profiling.describe_numeric(spark, folder).collect()}
    assert set(a) == set(e)
    for k, r in e.items():
        assert a[k]["count"] == r["count"] and a[k]["min"] == r["min"] and a[k]["max"] == r["max"]
