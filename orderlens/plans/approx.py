"""Approximate summaries for columns too large to count or sort exactly.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna sketch (``percentile_approx``); both merge partial
sketches from every task, so no group is ever gathered in one place and the
memory per group is fixed however large it grows.  Counts that partial
aggregation makes cheap (rows per group) stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.timestamps import elapsed_days, month_start, parse_iso_time
from orderlens.plans.orders import rollup_order_lines
from orderlens.sources.tables import read_table

# Relative standard deviation of the distinct counts: 1%, so a 5% error bound
# is five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/10000 of the count.
QUANTILE_ACCURACY = 10_000


def approx_buyers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact customer rows and estimated distinct buyers per customer state."""
    c = read_table(spark, data_dir, "customers").where(F.col("customer_state").isNotNull())
    return c.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("long").alias("customer_rows"),
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).cast("long").alias("buyers"),
    )


def approx_buyers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact orders and estimated distinct buying persons per purchase month."""
    o = read_table(spark, data_dir, "shop_orders").select(
        "customer_id", month_start(parse_iso_time("order_purchase_timestamp")).alias("month")
    )
    c = read_table(spark, data_dir, "customers").select("customer_id", "customer_unique_id")
    joined = o.join(c, "customer_id", "inner").where(F.col("month").isNotNull())
    return joined.groupBy("month").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).cast("long").alias("buyers"),
    )


def approx_delivery_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of delivery days per purchase month."""
    o = read_table(spark, data_dir, "shop_orders")
    purchased = parse_iso_time("order_purchase_timestamp")
    days = o.select(
        month_start(purchased).alias("month"),
        elapsed_days(purchased, parse_iso_time("order_delivered_customer_date")).alias("days"),
    ).where(F.col("month").isNotNull() & F.col("days").isNotNull())
    q = F.percentile_approx("days", [0.5, 0.9], QUANTILE_ACCURACY)
    return days.groupBy("month").agg(F.count(F.lit(1)).cast("long").alias("delivered"), q.alias("q")).select(
        "month", "delivered", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_order_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated percentiles 1 to 99 of the per-order item price totals."""
    totals = rollup_order_lines(read_table(spark, data_dir, "order_items")).select("price")
    levels = [p / 100 for p in range(1, 100)]
    sketch = totals.agg(F.percentile_approx("price", levels, QUANTILE_ACCURACY).alias("q"))
    return sketch.select(F.posexplode("q").alias("i", "value")).select(
        (F.col("i") + 1).cast("int").alias("percentile"), F.col("value").cast("decimal(28,2)").alias("value")
    )


def approx_top_products(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    """Products holding at least ``share`` of all order lines, with their line counts.

    Lines per product are counted exactly: partial aggregation makes that as
    cheap as a sketch here, and exact counts meet any error bound.
    """
    items = read_table(spark, data_dir, "order_items").select("product_id")
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    total = items.agg(F.count(F.lit(1)).alias("__n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("lines") >= F.col("__n") * F.lit(share))
        .select("product_id", F.col("lines").cast("long"))
    )
