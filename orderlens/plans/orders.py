"""Order-grain jobs: roll-ups, buyer history, category translation, order facts, model table.

The reference flow joins six tables to one row per reviewed order:

    clean_reviews  -inner-  shop_orders  -left-  rollup_items
                   -inner-  customers_with_history  -inner-  translate_categories
                   -left-   rollup_payments

All ``order_id`` joins come first, so the reviews, orders and both roll-ups
meet in one shuffle on ``order_id`` (the roll-ups are already partitioned
by it); then one shuffle on ``customer_id``, then the product join, which
goes through ``lookup_join`` because a few products are far more popular
than the rest.

Two behaviours of the source are kept on purpose and are visible in the
output: the product join uses the roll-up's joined product list, so orders
with two or more distinct products (and orders without lines) drop out,
while several units of one product survive; and the category frequencies
and indicator levels of the model table are learned from all order facts
before incomplete rows are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import ordered_concat, sorted_distinct_concat, threshold_label
from orderlens.functions.timestamps import elapsed_days, parse_iso_time
from orderlens.operators.distributions import value_counts as value_counts_of
from orderlens.operators.features import frequency_encode, indicator_map, min_max_scale
from orderlens.operators.relational import drop_incomplete, group_count_flag, top_groups, translate_column
from orderlens.operators.skew import frequent_keys, lookup_join
from orderlens.plans.reviews import CLEANED_REVIEWS_SQL, clean_review_versions
from orderlens.plans.sqlparts import elapsed_days as sql_days
from orderlens.plans.sqlparts import iso_time
from orderlens.session import materialize
from orderlens.sources.tables import read_table

SCALED_FEATURES = [
    "price",
    "freight_value",
    "product_photos_qty",
    "product_weight_g",
    "payment_installments",
    "time_to_deliver_to_customer",
]
REQUIRED_FEATURES = [
    "product_weight_g",
    "product_photos_qty",
    "time_to_deliver_to_customer",
    "product_category_name_freq",
    "payment_installments",
    "payment_value",
]
# Columns of the order facts, in output order.
FACT_COLUMNS = [
    "order_id",
    "review_id",
    "review_score",
    "review_creation_date",
    "review_answer_timestamp",
    "historical_review",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "price",
    "freight_value",
    "total_items",
    "shipping_limit_date",
    "product_id",
    "seller_id",
    "customer_unique_id",
    "customer_zip_code_prefix",
    "customer_city",
    "customer_state",
    "customer_history",
    "product_category_name",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "payment_sequential",
    "payment_installments",
    "payment_value",
    "payment_type",
]
# Feature order of the model table; indicator entries follow by key.
FEATURE_COLUMNS = SCALED_FEATURES + [
    "total_items",
    "payment_value",
    "customer_history",
    "product_category_name_freq",
]


# ---------------------------------------------------------------- builders


def rollup_order_lines(items: DataFrame) -> DataFrame:
    """One row per order: money sums, largest item number, latest shipping limit, products, sellers.

    Every line counts, exact repeats included.  ``total_items`` is the
    largest ``order_item_id`` (equal to the line count only when numbering
    has no gaps).  Products and sellers are the distinct ids sorted as text
    and joined with ``', '``.
    """
    return (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum("price").cast("decimal(28,2)").alias("price"),
            F.sum("freight_value").cast("decimal(28,2)").alias("freight_value"),
            F.max("order_item_id").cast("int").alias("total_items"),
            F.max(parse_iso_time("shipping_limit_date")).alias("shipping_limit_date"),
            sorted_distinct_concat("product_id").alias("product_id"),
            sorted_distinct_concat("seller_id").alias("seller_id"),
        )
    )


def rollup_payment_rows(payments: DataFrame) -> DataFrame:
    """One row per order: summed sequence numbers, installments and value, types in sequence order.

    Sequence numbers are summed (1, 2, 3 gives 6), as the source does; an
    all-missing group sums to 0.  Types are listed by ascending sequence
    number, repeats kept, joined with one blank.
    """
    return (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.coalesce(F.sum("payment_sequential"), F.lit(0)).cast("long").alias("payment_sequential"),
            F.coalesce(F.sum("payment_installments"), F.lit(0)).cast("long").alias("payment_installments"),
            F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(28,2)").alias("payment_value"),
            ordered_concat("payment_type", "payment_sequential", " ").alias("payment_type"),
        )
    )


def flag_returning_customers(customers: DataFrame) -> DataFrame:
    """Add ``customer_history``: 1 when the person has more than one customer id."""
    return group_count_flag(
        customers, "customer_unique_id", "customer_history", min_count=2, counted="customer_id"
    )


def translate_product_categories(products: DataFrame, names: DataFrame) -> DataFrame:
    """Products with their category replaced by its English name; others dropped.

    The name table is a small reference table that does not grow with the
    data; Spark broadcasts it once its size estimate passes the broadcast
    threshold check, and falls back to a shuffle join otherwise.
    """
    lookup = names.select("product_category_name", "product_category_name_english")
    return translate_column(products, lookup, "product_category_name", "product_category_name_english")


def build_order_facts(
    reviews: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    category_names: DataFrame,
    payments: DataFrame,
    hot_share: float = 0.001,
) -> DataFrame:
    """One row per reviewed order with review, order, roll-up, buyer and product columns.

    Orders with two or more distinct products, and orders without lines, are
    dropped (the product join key is the roll-up's joined product list).
    Orders without payments keep NULL payment columns.
    """
    return join_order_facts(
        clean_review_versions(reviews), orders, items, customers, products, category_names, payments, hot_share
    )


def join_order_facts(
    cleaned_reviews: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    category_names: DataFrame,
    payments: DataFrame,
    hot_share: float = 0.001,
) -> DataFrame:
    """``build_order_facts`` from reviews already reduced to one per order and review id."""
    facts = (
        cleaned_reviews.join(orders, "order_id", "inner")
        .join(rollup_order_lines(items), "order_id", "left")
        .join(rollup_payment_rows(payments), "order_id", "left")
        .join(flag_returning_customers(customers), "customer_id", "inner")
    )
    translated = translate_product_categories(products, category_names)
    hot_products = frequent_keys(items.select("product_id"), "product_id", hot_share)
    facts = lookup_join(facts, translated, "product_id", "inner", hot_keys=hot_products,
                        salt_columns=["order_id"])
    return facts.select(*FACT_COLUMNS)


def build_feature_table(facts: DataFrame) -> DataFrame:
    """The model table: delivery days, indicators, category share, complete rows, scaling, label.

    Indicator levels and category shares are learned from all facts; rows
    missing a required feature are then dropped, and min-max scaling is
    learned from the remaining rows.  A constant column scales to NULL.
    The facts are materialized once, since four passes read them.
    """
    f = materialize(facts).withColumn(
        "time_to_deliver_to_customer",
        elapsed_days(parse_iso_time("order_purchase_timestamp"), parse_iso_time("order_delivered_customer_date")),
    )
    f = indicator_map(f, {"status": "order_status", "state": "customer_state"}, out="indicators")
    f = frequency_encode(f, "product_category_name", "product_category_name_freq")
    f = drop_incomplete(f, REQUIRED_FEATURES)
    f = min_max_scale(f, SCALED_FEATURES)
    return f.select(
        "order_id",
        *[F.col(c).cast("double").alias(c) for c in SCALED_FEATURES],
        F.col("total_items").cast("int").alias("total_items"),
        F.col("payment_value").cast("double").alias("payment_value"),
        F.col("customer_history").cast("int").alias("customer_history"),
        F.col("product_category_name_freq").cast("double").alias("product_category_name_freq"),
        "indicators",
        threshold_label("review_score", 4).alias("positive_review"),
    )


def read_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    def t(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    return build_order_facts(
        t("order_reviews"), t("shop_orders"), t("order_items"), t("customers"),
        t("products"), t("category_names"), t("order_payments"),
    )


def read_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feature_table(read_order_facts(spark, data_dir))


# ---------------------------------------------------------------- jobs


def rollup_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines rolled up to one row per order."""
    return rollup_order_lines(read_table(spark, data_dir, "order_items"))


def rollup_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments rolled up to one row per order."""
    return rollup_payment_rows(read_table(spark, data_dir, "order_payments"))


def customers_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with the returning-buyer flag."""
    return flag_returning_customers(read_table(spark, data_dir, "customers"))


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with English category names; untranslatable ones dropped."""
    return translate_product_categories(
        read_table(spark, data_dir, "products"), read_table(spark, data_dir, "category_names")
    )


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reviewed order from six joined tables (see the module notes)."""
    return read_order_facts(spark, data_dir)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table built from the order facts."""
    return read_feature_table(spark, data_dir)


def delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional days from purchase to delivery per order; NULL when either is missing."""
    o = read_table(spark, data_dir, "shop_orders")
    return o.select(
        "order_id",
        elapsed_days(parse_iso_time("order_purchase_timestamp"), parse_iso_time("order_delivered_customer_date")).alias(
            "delivery_days"
        ),
    )


def order_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 indicators of order status and buyer state, first level of each left out."""
    o = read_table(spark, data_dir, "shop_orders").select("order_id", "customer_id", "order_status")
    c = read_table(spark, data_dir, "customers").select("customer_id", "customer_state")
    joined = o.join(c, "customer_id", "inner")
    return indicator_map(joined, {"status": "order_status", "state": "customer_state"}).select(
        "order_id", "indicators"
    )


def category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's category share among categorised products."""
    p = read_table(spark, data_dir, "products").select("product_id", "product_category_name")
    return frequency_encode(p, "product_category_name", "product_category_name_freq")


PRODUCT_MEASURES = [
    "product_weight_g",
    "product_photos_qty",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]


def scale_product_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product weight, photo count and dimensions rescaled to 0-1."""
    p = read_table(spark, data_dir, "products").select("product_id", *PRODUCT_MEASURES)
    return min_max_scale(p, PRODUCT_MEASURES)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives and positive share of the model table."""
    ft = read_feature_table(spark, data_dir)
    return ft.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.coalesce(F.sum("positive_review"), F.lit(0)).cast("long").alias("positives"),
        F.try_divide(F.sum("positive_review").cast("double"), F.count(F.lit(1))).cast("double").alias("positive_share"),
    )


def top_states_review_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten buyer states with most reviewed orders: positive rate and mean delivery days."""
    r = clean_review_versions(read_table(spark, data_dir, "order_reviews")).select("order_id", "review_score")
    o = read_table(spark, data_dir, "shop_orders").select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date"
    )
    c = read_table(spark, data_dir, "customers").select("customer_id", "customer_state")
    joined = r.join(o, "order_id", "inner").join(c, "customer_id", "inner")
    days = elapsed_days(parse_iso_time("order_purchase_timestamp"), parse_iso_time("order_delivered_customer_date"))
    per_state = joined.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("long").alias("reviewed_orders"),
        F.avg(threshold_label("review_score", 4).cast("double")).alias("positive_rate"),
        F.avg(days).alias("mean_delivery_days"),
    )
    return top_groups(per_state, "customer_state", "reviewed_orders", 10, rank_col=None).select(
        "customer_state", "reviewed_orders", "positive_rate", "mean_delivery_days"
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per value of buyer city, buyer state and English product category."""
    c = read_table(spark, data_dir, "customers")
    p = translate_product_categories(
        read_table(spark, data_dir, "products"), read_table(spark, data_dir, "category_names")
    )
    return (
        value_counts_of(c, "customer_city", "customer_city")
        .unionByName(value_counts_of(c, "customer_state", "customer_state"))
        .unionByName(value_counts_of(p, "product_category_name", "product_category_name"))
    )


# ---------------------------------------------------------------- reference SQL

ROLLUP_ITEMS_SQL = f"""
SELECT order_id,
       CAST(sum(price) AS DECIMAL(28,2)) AS price,
       CAST(sum(freight_value) AS DECIMAL(28,2)) AS freight_value,
       CAST(max(order_item_id) AS INTEGER) AS total_items,
       max({iso_time('shipping_limit_date')}) AS shipping_limit_date,
       string_agg(DISTINCT product_id, ', ' ORDER BY product_id) AS product_id,
       string_agg(DISTINCT seller_id, ', ' ORDER BY seller_id) AS seller_id
FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
"""

ROLLUP_PAYMENTS_SQL = """
SELECT order_id,
       CAST(coalesce(sum(payment_sequential), 0) AS BIGINT) AS payment_sequential,
       CAST(coalesce(sum(payment_installments), 0) AS BIGINT) AS payment_installments,
       CAST(coalesce(sum(payment_value), 0) AS DECIMAL(28,2)) AS payment_value,
       string_agg(payment_type, ' ' ORDER BY payment_sequential, payment_type) AS payment_type
FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id
"""

CUSTOMERS_WITH_HISTORY_SQL = """
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
       CASE WHEN g.ids > 1 THEN 1 ELSE 0 END AS customer_history
FROM customers c
LEFT JOIN (SELECT customer_unique_id, count(DISTINCT customer_id) AS ids
           FROM customers WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id) g
  ON c.customer_unique_id = g.customer_unique_id
"""

TRANSLATED_PRODUCTS_SQL = """
SELECT p.product_id, t.product_category_name_english AS product_category_name,
       p.product_name_lenght, p.product_description_lenght, p.product_photos_qty, p.product_weight_g,
       p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM products p JOIN category_names t ON p.product_category_name = t.product_category_name
"""

ORDER_FACTS_SQL = f"""
WITH rv AS ({CLEANED_REVIEWS_SQL}),
it AS ({ROLLUP_ITEMS_SQL}),
pay AS ({ROLLUP_PAYMENTS_SQL}),
cu AS ({CUSTOMERS_WITH_HISTORY_SQL}),
pr AS ({TRANSLATED_PRODUCTS_SQL})
SELECT rv.order_id, rv.review_id, rv.review_score, rv.review_creation_date, rv.review_answer_timestamp,
       rv.historical_review, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       it.price, it.freight_value, it.total_items, it.shipping_limit_date, it.product_id, it.seller_id,
       cu.customer_unique_id, cu.customer_zip_code_prefix, cu.customer_city, cu.customer_state,
       cu.customer_history, pr.product_category_name, pr.product_name_lenght, pr.product_description_lenght,
       pr.product_photos_qty, pr.product_weight_g, pr.product_length_cm, pr.product_height_cm,
       pr.product_width_cm, pay.payment_sequential, pay.payment_installments, pay.payment_value,
       pay.payment_type
FROM rv
JOIN shop_orders o ON o.order_id = rv.order_id
LEFT JOIN it ON it.order_id = rv.order_id
LEFT JOIN pay ON pay.order_id = rv.order_id
JOIN cu ON cu.customer_id = o.customer_id
JOIN pr ON pr.product_id = it.product_id
"""

_DAYS = sql_days(iso_time("order_purchase_timestamp"), iso_time("order_delivered_customer_date"))

DELIVERY_DAYS_SQL = f"""
SELECT order_id, {_DAYS} AS delivery_days FROM shop_orders
"""

CATEGORY_FREQUENCY_SQL = """
SELECT p.product_id, p.product_category_name,
       CAST(g.n AS DOUBLE) / (SELECT count(product_category_name) FROM products) AS product_category_name_freq
FROM products p
LEFT JOIN (SELECT product_category_name, count(*) AS n FROM products
           WHERE product_category_name IS NOT NULL GROUP BY product_category_name) g
  ON p.product_category_name = g.product_category_name
"""


def _scaled(col: str, table: str) -> str:
    x = f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"
    lo = f"(SELECT min({x}) FROM {table})"
    hi = f"(SELECT max({x}) FROM {table})"
    return f"CASE WHEN {hi} = {lo} THEN NULL ELSE ({x} - {lo}) / ({hi} - {lo}) END AS {col}"


SCALE_PRODUCT_MEASURES_SQL = (
    "SELECT product_id, " + ", ".join(_scaled(c, "products") for c in PRODUCT_MEASURES) + " FROM products"
)

TOP_STATES_REVIEW_RATE_SQL = f"""
WITH rv AS ({CLEANED_REVIEWS_SQL})
SELECT c.customer_state, count(*) AS reviewed_orders,
       avg(CASE WHEN rv.review_score >= 4 THEN 1.0 ELSE 0.0 END) AS positive_rate,
       avg({_DAYS}) AS mean_delivery_days
FROM rv JOIN shop_orders o ON o.order_id = rv.order_id JOIN customers c ON c.customer_id = o.customer_id
GROUP BY c.customer_state
ORDER BY reviewed_orders DESC, c.customer_state ASC NULLS FIRST
LIMIT 10
"""

VALUE_COUNTS_SQL = f"""
WITH v AS (
  SELECT 'customer_city' AS column_name, customer_city AS value FROM customers
  UNION ALL SELECT 'customer_state', customer_state FROM customers
  UNION ALL SELECT 'product_category_name', product_category_name FROM ({TRANSLATED_PRODUCTS_SQL})
)
SELECT column_name, value, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM v WHERE value IS NOT NULL GROUP BY column_name, value
"""
