"""Keep the order facts current as batches of new rows arrive in any table.

A batch may add rows to any of the seven input tables.  Each batch:

1. is written to a raw store under its batch id (re-applying a batch
   overwrites the same folder, so it never doubles rows);
2. updates the per-order latest review version (the first cleaning step),
   an idempotent keyed upsert;
3. works out which orders can have changed: orders named by new reviews,
   orders, lines or payments; orders of persons with new customer rows
   (their returning-buyer flag may flip); orders containing products whose
   product or category rows arrived; and every order sharing a review id
   with an affected order before or after the update (the second cleaning
   step compares them);
4. recomputes the facts of exactly those orders from the stores and merges
   them into the facts table, deleting the ones that no longer qualify
   (an order that gains a second product, loses its review, ...).

Work per batch is proportional to the affected orders and their groups,
not to the whole history, except for the scans of the raw stores.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.relational import keep_latest
from orderlens.plans.orders import join_order_facts
from orderlens.session import materialize
from orderlens.sources.schemas import TABLE_SCHEMAS
from orderlens.streaming.jobs import merge_review_versions_into, typed_review_versions
from orderlens.streaming.upsert import merge_into, read_keyed_table, table_exists

FACT_INPUTS = [
    "order_reviews",
    "shop_orders",
    "order_items",
    "customers",
    "products",
    "category_names",
    "order_payments",
]


class OrderFactsState:
    """Folders of one maintained order-facts table and its input stores."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.facts = os.path.join(root, "facts")
        self.latest_reviews = os.path.join(root, "latest_review_per_order")

    def raw(self, table: str) -> str:
        return os.path.join(self.root, "raw", table)

    def store(self, table: str) -> DataFrame:
        """All rows of ``table`` received so far (empty before the first)."""
        path = self.raw(table)
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(jpath):
            return self.spark.createDataFrame([], TABLE_SCHEMAS[table])
        return self.spark.read.schema(TABLE_SCHEMAS[table]).option("recursiveFileLookup", True).parquet(path)

    def read_facts(self) -> DataFrame:
        return read_keyed_table(self.spark, self.facts)


def _orders_of(df: DataFrame) -> DataFrame:
    return df.select("order_id").where(F.col("order_id").isNotNull())


def apply_batch(state: OrderFactsState, batch: dict[str, DataFrame], batch_id: int) -> None:
    """Fold one batch of new input rows into the maintained order facts."""
    spark = state.spark
    unknown = set(batch) - set(FACT_INPUTS)
    if unknown:
        raise ValueError(f"unexpected tables {sorted(unknown)}")
    for table, rows in batch.items():
        rows.select(*TABLE_SCHEMAS[table].fieldNames()).write.mode("overwrite").parquet(
            os.path.join(state.raw(table), f"batch={batch_id}")
        )
    store = {t: state.store(t) for t in FACT_INPUTS}
    new = {t: state.spark.read.parquet(os.path.join(state.raw(t), f"batch={batch_id}")) for t in batch}

    # Orders directly named by the batch.
    touched = [_orders_of(new[t]) for t in ("order_reviews", "shop_orders", "order_items", "order_payments") if t in new]
    if "customers" in new:
        persons = new["customers"].select("customer_unique_id").where(F.col("customer_unique_id").isNotNull())
        ids = (
            store["customers"].join(persons.distinct(), "customer_unique_id", "left_semi").select("customer_id")
            .union(new["customers"].select("customer_id"))
        )
        touched.append(store["shop_orders"].join(ids.distinct(), "customer_id", "left_semi").select("order_id"))
    products = []
    if "products" in new:
        products.append(new["products"].select("product_id"))
    if "category_names" in new:
        products.append(
            store["products"].join(new["category_names"].select("product_category_name").distinct(),
                                   "product_category_name", "left_semi").select("product_id")
        )
    for p in products:
        touched.append(store["order_items"].join(p.distinct(), "product_id", "left_semi").select("order_id"))
    if not touched:
        return
    direct = touched[0]
    for t in touched[1:]:
        direct = direct.union(t)
    direct = materialize(direct.distinct())

    # Step 1 of review cleaning, kept per order; remember the winners' review ids before and after.
    before = (
        read_keyed_table(spark, state.latest_reviews).join(direct, "order_id", "left_semi").select("review_id")
        if table_exists(spark, state.latest_reviews)
        else spark.createDataFrame([], "review_id string")
    )
    before = materialize(before)
    if "order_reviews" in new:
        merge_review_versions_into(typed_review_versions(new["order_reviews"]), state.latest_reviews)
    if not table_exists(spark, state.latest_reviews):
        latest = spark.createDataFrame([], "order_id string, review_id string, review_score int, "
                                           "review_creation_date string, review_answer_timestamp timestamp_ntz, "
                                           "historical_review int")
    else:
        latest = read_keyed_table(spark, state.latest_reviews)
    after = latest.join(direct, "order_id", "left_semi").select("review_id")
    claimed = before.union(after).where(F.col("review_id").isNotNull()).distinct()
    affected = materialize(direct.union(latest.join(claimed, "review_id", "left_semi").select("order_id")).distinct())

    # Step 2 over complete review-id groups of the affected orders.
    groups = latest.join(latest.join(affected, "order_id", "left_semi").select("review_id").distinct(),
                         "review_id", "left_semi")
    cleaned = keep_latest(groups, ["review_id"], "review_answer_timestamp", [F.col("order_id").desc_nulls_last()])
    cleaned = cleaned.join(affected, "order_id", "left_semi").select(
        "order_id", "review_id", "review_score", "review_creation_date",
        "review_answer_timestamp", "historical_review",
    )

    orders = store["shop_orders"].join(affected, "order_id", "left_semi")
    persons = store["customers"].join(orders.select("customer_id").distinct(), "customer_id", "left_semi") \
        .select("customer_unique_id").distinct()
    customers = store["customers"].join(orders.select("customer_id").distinct(), "customer_id", "left_semi").unionByName(
        store["customers"].join(persons, "customer_unique_id", "left_semi")
    ).distinct()
    facts = join_order_facts(
        cleaned,
        orders,
        store["order_items"].join(affected, "order_id", "left_semi"),
        customers,
        store["products"],
        store["category_names"],
        store["order_payments"].join(affected, "order_id", "left_semi"),
    )
    merge_into(facts, state.facts, ["order_id"], delete_keys=affected)
