"""Audits of what joins lose and what does not add up.

Why reviewed orders miss the model table, which rows point to nothing, and
where payments differ from charges.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.relational import drop_columns, group_max, group_rows, sort_rows
from orderlens.operators.skew import frequent_keys, lookup_join
from orderlens.plans.encoding import REQUIRED, present, with_delivery_days
from orderlens.plans.modeling import FEATURE_TABLE_SQL
from orderlens.plans.orders import (
    ORDER_FACTS_SQL,
    TRANSLATED_PRODUCTS_SQL,
    rollup_order_lines,
    rollup_payment_rows,
    translate_product_categories,
)
from orderlens.plans.reviews import CLEANED_REVIEWS_SQL, clean_review_versions
from orderlens.session import job_folder
from orderlens.sources.tables import read_table

#: Referring table and column, and the table and column that should hold the value.
REFERENCES = [
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_names", "product_category_name"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
]


def review_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reviewed order ``kept``, or the first step that keeps it out of the model table.

    The joins of the order facts are made as outer joins whose flags tell what
    was found, so an order is followed through all of them in one pass.
    """
    t = lambda name: read_table(spark, data_dir, name)
    found = lambda name: F.lit(True).alias(name)
    reviews, products = t("order_reviews"), translate_product_categories(t("products"), t("category_names"))
    orders = t("shop_orders").select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date", found("has_order")
    )
    joined = (
        reviews.select("order_id").distinct()
        .join(clean_review_versions(reviews).select("order_id", found("has_review")), "order_id", "left")
        .join(orders, "order_id", "left")
        .join(rollup_order_lines(t("order_items")).select("order_id", "product_id", found("has_lines")), "order_id", "left")
        .join(rollup_payment_rows(t("order_payments")).select("order_id", "payment_installments", "payment_value"), "order_id", "left")
        .join(t("customers").select("customer_id", found("has_customer")), "customer_id", "left")
    )
    measures = products.select("product_id", "product_weight_g", "product_photos_qty", found("has_product"))
    joined = with_delivery_days(lookup_join(joined, measures, "product_id", hot_keys=frequent_keys(t("order_items").select("product_id"), "product_id")))
    kinds = dict(joined.dtypes)
    incomplete = reduce(lambda a, b: a | b, [~present(c, kinds[c]) for c in REQUIRED])
    # An order with several products has their ids joined, which no product has.
    reason = (
        F.when(F.col("has_review").isNull(), "review_lost")
        .when(F.col("has_order").isNull(), "no_order")
        .when(F.col("has_lines").isNull(), "no_lines")
        .when(F.col("has_customer").isNull(), "no_customer")
        .when(F.col("has_product").isNull() & F.contains("product_id", F.lit(", ")), "several_products")
        .when(F.col("has_product").isNull(), "no_category")
        .when(incomplete, "incomplete")
        .otherwise("kept")
    )
    return joined.select("order_id", reason.alias("reason"))


def set_orphans_aside(table: DataFrame, column: str, known: DataFrame, folder: str) -> DataFrame:
    """One row with the ``rows``, ``nulls`` and ``orphans`` of a reference; the orphan rows are written to ``folder``.

    ``known`` has one column with the values that exist.  Values are counted
    before they are looked up, so one that many rows share is looked up once.
    """
    values = table.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    exists = known.toDF("value").where("value IS NOT NULL").distinct().withColumn("known", F.lit(True))
    judged = values.join(exists, "value", "left").withColumn("orphan", F.col("value").isNotNull() & F.col("known").isNull())
    missing = judged.where("orphan").select(F.col("value").alias(column), F.lit(True).alias("__orphan"))
    hot = frequent_keys(table.select(column), column)
    lookup_join(table, missing, column, "inner", hot_keys=hot).drop("__orphan").write.parquet(folder)
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")
    return judged.agg(total(F.lit(True)).alias("rows"), total(F.col("value").isNull()).alias("nulls"), total(F.col("orphan")).alias("orphans"))


def quarantine_orphans(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Rows, nulls and orphans of every reference between the raw tables.

    Under ``folder`` each reference has a folder of its own, named
    ``<table>.<column>``, with its orphan rows as they are in the table.
    """
    counted = []
    for name, column, target, key in REFERENCES:
        found = set_orphans_aside(tables[name], column, tables[target].select(key), os.path.join(folder, f"{name}.{column}"))
        names = {"table_name": name, "column_name": column, "target_table": target}
        counted.append(found.select(*[F.lit(v).alias(k) for k, v in names.items()], "rows", "nulls", "orphans"))
    return reduce(DataFrame.union, counted)


def quarantine_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The references between the raw tables, with how many rows point to nothing; these are set aside in a new job folder."""
    tables = {name: read_table(spark, data_dir, name) for reference in REFERENCES for name in (reference[0], reference[2])}
    return quarantine_orphans(tables, job_folder(spark, "quarantine_orphan_rows"))


def reconcile_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each order cost against what was paid for it; exact repeated lines and payments count once."""
    money = lambda c: F.sum(c).cast("decimal(28,2)")
    lines, payments = (read_table(spark, data_dir, name).where("order_id IS NOT NULL").distinct() for name in ("order_items", "order_payments"))
    charged = lines.groupBy("order_id").agg(money(F.col("price") + F.col("freight_value")).alias("charged"))
    paid = payments.groupBy("order_id").agg(money("payment_value").alias("paid"))
    difference = (F.coalesce("paid", F.lit(0)) - F.coalesce("charged", F.lit(0))).cast("decimal(28,2)")
    result = (
        F.when(F.col("charged").isNull(), "no_lines")
        .when(F.col("paid").isNull(), "no_payment")
        .when(F.col("difference") == 0, "equal")
        .when(F.col("difference") < 0, "underpaid")
        .otherwise("overpaid")
    )
    return charged.join(paid, "order_id", "full").withColumn("difference", difference).withColumn("result", result)


def item_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of orders whose largest item number is not their number of lines, which the roll-up gives as ``total_items``.

    Exact repeated lines count once.
    """
    lines = drop_columns(read_table(spark, data_dir, "order_items").distinct(), ["shipping_limit_date", "price", "freight_value"])
    numbered = group_rows(group_max(lines, "order_id", "order_item_id", "total_items"), "order_id", "lines")
    return sort_rows(numbered.where("total_items != lines"), ["order_id", "order_item_id"])


# ---------------------------------------------------------------- reference SQL

REVIEW_EXCLUSION_REASONS_SQL = f"""
SELECT r.order_id,
       CASE WHEN r.order_id NOT IN (SELECT order_id FROM ({CLEANED_REVIEWS_SQL}) WHERE order_id IS NOT NULL) THEN 'review_lost'
            WHEN o.order_id IS NULL THEN 'no_order'
            WHEN i.order_id IS NULL THEN 'no_lines'
            WHEN o.customer_id NOT IN (SELECT customer_id FROM customers) THEN 'no_customer'
            WHEN i.products > 1 THEN 'several_products'
            WHEN i.product_id IS NULL OR i.product_id NOT IN (SELECT product_id FROM ({TRANSLATED_PRODUCTS_SQL})) THEN 'no_category'
            WHEN r.order_id IN (SELECT order_id FROM ({FEATURE_TABLE_SQL})) THEN 'kept'
            WHEN r.order_id IN (SELECT order_id FROM ({ORDER_FACTS_SQL})) THEN 'incomplete' END AS reason
FROM (SELECT DISTINCT order_id FROM order_reviews) r
LEFT JOIN shop_orders o ON o.order_id = r.order_id
LEFT JOIN (SELECT order_id, count(DISTINCT product_id) AS products, min(product_id) AS product_id
           FROM order_items GROUP BY order_id) i ON i.order_id = r.order_id
"""

QUARANTINE_ORPHAN_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, '{target}' AS target_table, count(*) AS rows,
    count(*) - count({column}) AS nulls,
    count(*) FILTER ({column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)) AS orphans
    FROM {name}"""
    for name, column, target, key in REFERENCES
)

RECONCILE_ORDER_PAYMENTS_SQL = """
WITH c AS (SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(28,2)) AS charged
           FROM (SELECT DISTINCT * FROM order_items) WHERE order_id IS NOT NULL GROUP BY order_id),
p AS (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(28,2)) AS paid
      FROM (SELECT DISTINCT * FROM order_payments) WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_id, charged, paid, coalesce(paid, 0) - coalesce(charged, 0) AS difference,
       CASE WHEN charged IS NULL THEN 'no_lines' WHEN paid IS NULL THEN 'no_payment' WHEN paid = charged THEN 'equal'
            WHEN paid < charged THEN 'underpaid' ELSE 'overpaid' END AS result
FROM c FULL JOIN p USING (order_id)
"""

ITEM_NUMBER_GAPS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items),
g AS (SELECT order_id, max(order_item_id) AS total_items, count(*) AS lines FROM l GROUP BY order_id)
SELECT l.order_id, order_item_id, product_id, seller_id, total_items, lines
FROM l JOIN g ON g.order_id = l.order_id WHERE total_items != lines
"""
