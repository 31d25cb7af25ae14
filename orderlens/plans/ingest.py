"""Ingest jobs: typed tables from the raw extracts, with bad time text set aside.

The raw extracts ship times as text.  Ingest binds columns by name through
the declared schemas, parses every time column, writes the typed table and
reads it back, so later jobs start from typed, column-pruned Parquet.  For
orders and lines a value that does not parse becomes NULL and the original
text goes to a quarantine table (``bad_time_text``); for reviews the answer
time must parse, and any bad text fails the whole job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.timestamps import parse_day_first, parse_iso_time
from orderlens.operators.relational import group_rows
from orderlens.plans.reviews import type_reviews
from orderlens.plans.sqlparts import day_first_time, iso_time
from orderlens.session import job_folder
from orderlens.sources.tables import read_table

ORDER_TIME_COLUMNS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

# (table, time column, key column, parser) of every time column of the raw extracts.
TIME_COLUMNS = [
    *[("shop_orders", c, "order_id", "iso") for c in ORDER_TIME_COLUMNS],
    ("order_items", "shipping_limit_date", "order_id", "iso"),
    ("order_reviews", "review_creation_date", "review_id", "iso"),
    ("order_reviews", "review_answer_timestamp", "review_id", "day_first"),
]


def type_orders(orders: DataFrame) -> DataFrame:
    """Orders with the five time columns parsed (bad text becomes NULL)."""
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        *[parse_iso_time(c).alias(c) for c in ORDER_TIME_COLUMNS],
    )


def with_repeat_count(df: DataFrame, out: str = "repeat_count") -> DataFrame:
    """Add ``out``: the number of rows equal to this one in every column.

    Rows are keyed by an exact text encoding of all their columns, counted
    with partial aggregation and the counts joined back skew-safely, so even
    a group of identical copies holding a large share of the table is spread
    over all tasks.  No row is removed.
    """
    keyed = df.withColumn("__row", F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    return group_rows(keyed, "__row", out).drop("__row")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def bad_time_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-null time text of the given raw tables that does not parse in its column's format."""
    parts = []
    for table, column, key, kind in TIME_COLUMNS:
        if table not in tables:
            continue
        df = tables[table]
        parsed = parse_iso_time(column) if kind == "iso" else parse_day_first(column)
        parts.append(
            df.where(F.col(column).isNotNull() & parsed.isNull()).select(
                F.lit(table).alias("source_table"),
                F.lit(column).alias("column_name"),
                F.col(key).alias("row_key"),
                F.col(column).alias("raw_text"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders table, written once; unparseable time text written to a quarantine table."""
    raw = read_table(spark, data_dir, "shop_orders")
    folder = job_folder(spark, "ingest_orders")
    write_table(bad_time_values({"shop_orders": raw}), os.path.join(folder, "quarantine"))
    return write_table(type_orders(raw), os.path.join(folder, "orders"))


def ingest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines, written once, with the count of exactly repeated lines."""
    raw = with_repeat_count(read_table(spark, data_dir, "order_items"))
    typed = raw.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        parse_iso_time("shipping_limit_date").alias("shipping_limit_date"),
        "price",
        "freight_value",
        "repeat_count",
    )
    return write_table(typed, os.path.join(job_folder(spark, "ingest_order_items"), "order_items"))


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reviews, written once; unparseable answer time text fails the job."""
    typed = type_reviews(read_table(spark, data_dir, "order_reviews"))
    return write_table(typed, os.path.join(job_folder(spark, "ingest_reviews"), "order_reviews"))


def bad_time_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null time value of orders, lines and reviews that does not parse."""
    tables = {t: read_table(spark, data_dir, t) for t in ("shop_orders", "order_items", "order_reviews")}
    return bad_time_values(tables)


# ---------------------------------------------------------------- reference SQL

INGEST_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
       {', '.join(f'{iso_time(c)} AS {c}' for c in ORDER_TIME_COLUMNS)}
FROM shop_orders
"""

INGEST_ORDER_ITEMS_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id, {iso_time('shipping_limit_date')} AS shipping_limit_date,
       price, freight_value,
       count(*) OVER (PARTITION BY order_id, order_item_id, product_id, seller_id, shipping_limit_date,
                                   price, freight_value) AS repeat_count
FROM order_items
"""

INGEST_REVIEWS_SQL = f"""
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       {iso_time('review_creation_date')} AS review_creation_date,
       {day_first_time('review_answer_timestamp')} AS review_answer_timestamp
FROM order_reviews
"""


def _bad_sql(table: str, column: str, key: str, kind: str) -> str:
    parsed = iso_time(column) if kind == "iso" else day_first_time(column)
    return (
        f"SELECT '{table}' AS source_table, '{column}' AS column_name, {key} AS row_key, {column} AS raw_text "
        f"FROM {table} WHERE {column} IS NOT NULL AND {parsed} IS NULL"
    )


BAD_TIME_TEXT_SQL = "\nUNION ALL\n".join(_bad_sql(*spec) for spec in TIME_COLUMNS)
