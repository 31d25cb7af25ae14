"""Histogram jobs over the per-order totals (the tables behind the source's charts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.distributions import histogram, joint_distribution
from orderlens.plans.orders import (
    ROLLUP_ITEMS_SQL,
    ROLLUP_PAYMENTS_SQL,
    rollup_order_lines,
    rollup_payment_rows,
)
from orderlens.sources.tables import read_table


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    # Catalyst prunes the roll-up's aggregates that a histogram does not read.
    return rollup_order_lines(read_table(spark, data_dir, "order_items"))


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup_payment_rows(read_table(spark, data_dir, "order_payments"))


def order_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order item price totals in 500 bins over the observed range."""
    return histogram(_items(spark, data_dir), "price", 500)


def order_freight_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order freight totals in 400 bins over the observed range."""
    return histogram(_items(spark, data_dir), "freight_value", 400)


def installments_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order installment totals in 20 bins over the observed range."""
    return histogram(_payments(spark, data_dir), "payment_installments", 20)


def order_price_range_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order item price totals in 100 bins over 0-2000; totals outside are left out."""
    return histogram(_items(spark, data_dir), "price", 100, lo=0.0, hi=2000.0)


def payment_value_range_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order payment totals in 50 bins over 0-2000; totals outside are left out."""
    return histogram(_payments(spark, data_dir), "payment_value", 50, lo=0.0, hi=2000.0)


def installments_value_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per cell of a 20 x 50 grid of installment totals against payment totals."""
    return joint_distribution(_payments(spark, data_dir), "payment_installments", "payment_value", 20, 50)


# ---------------------------------------------------------------- reference SQL


def _bin_expr(x: str, lo: str, hi: str, bins: int) -> str:
    raw = f"LEAST(GREATEST(floor(({x} - {lo}) * ({float(bins)} / ({hi} - {lo}))), 0), {bins - 1})"
    width = f"(({hi} - {lo}) / {float(bins)})"
    return (
        f"(SELECT CASE WHEN {x} < {lo} + i * {width} THEN i - 1 "
        f"WHEN i < {bins - 1} AND {x} >= {lo} + (i + 1) * {width} THEN i + 1 ELSE i END "
        f"FROM (SELECT {raw} AS i))"
    )


def histogram_sql(values_sql: str, col: str, bins: int, lo: float | None = None, hi: float | None = None) -> str:
    """Reference histogram over ``col`` of ``values_sql`` (same binning rule as the operator)."""
    if lo is not None and hi is not None:
        vals = (
            f"SELECT CAST({col} AS DOUBLE) AS x FROM ({values_sql}) "
            f"WHERE {col} IS NOT NULL AND CAST({col} AS DOUBLE) BETWEEN {float(lo)} AND {float(hi)}"
        )
        rng = f"SELECT {float(lo)} AS lo, {float(hi)} AS hi"
    else:
        vals = f"SELECT CAST({col} AS DOUBLE) AS x FROM ({values_sql}) WHERE {col} IS NOT NULL"
        rng = (
            "SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo, "
            "CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v"
        )
    width = f"((r.hi - r.lo) / {float(bins)})"
    return f"""
WITH v AS ({vals}),
r AS ({rng}),
b AS (SELECT {_bin_expr('v.x', 'r.lo', 'r.hi', bins)} AS bin FROM v, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, r.lo + g.bin * {width} AS lower,
       CASE WHEN g.bin = {bins - 1} THEN r.hi ELSE r.lo + (g.bin + 1) * {width} END AS upper,
       coalesce(c.n, 0) AS orders
FROM range({bins}) g(bin) CROSS JOIN r LEFT JOIN c ON c.bin = g.bin
WHERE r.lo IS NOT NULL
"""


ORDER_PRICE_HISTOGRAM_SQL = histogram_sql(ROLLUP_ITEMS_SQL, "price", 500)
ORDER_FREIGHT_HISTOGRAM_SQL = histogram_sql(ROLLUP_ITEMS_SQL, "freight_value", 400)
INSTALLMENTS_HISTOGRAM_SQL = histogram_sql(ROLLUP_PAYMENTS_SQL, "payment_installments", 20)
ORDER_PRICE_RANGE_HISTOGRAM_SQL = histogram_sql(ROLLUP_ITEMS_SQL, "price", 100, 0.0, 2000.0)
PAYMENT_VALUE_RANGE_HISTOGRAM_SQL = histogram_sql(ROLLUP_PAYMENTS_SQL, "payment_value", 50, 0.0, 2000.0)

INSTALLMENTS_VALUE_GRID_SQL = f"""
WITH v AS (SELECT CAST(payment_installments AS DOUBLE) AS x, CAST(payment_value AS DOUBLE) AS y
           FROM ({ROLLUP_PAYMENTS_SQL}) WHERE payment_installments IS NOT NULL AND payment_value IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xlo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xhi,
             CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS ylo,
             CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yhi FROM v)
SELECT CAST({_bin_expr('v.x', 'r.xlo', 'r.xhi', 20)} AS INTEGER) AS x_bin,
       CAST({_bin_expr('v.y', 'r.ylo', 'r.yhi', 50)} AS INTEGER) AS y_bin,
       count(*) AS orders
FROM v, r GROUP BY ALL
"""
