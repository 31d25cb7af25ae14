"""Stream jobs over extract folders.

Each ``start_*`` function starts one Structured Streaming query and returns
it; the caller picks the trigger (``availableNow`` to drain what is there,
or a processing-time trigger to keep running).  Progress and operator state
live in ``checkpoint``; restarting with the same folder resumes exactly
where the previous run stopped.  Each ``read_*`` function returns the
maintained table.

No job uses a watermark: rows may arrive arbitrarily late and must still
count, so de-duplication and aggregation state is kept for all keys (Spark
keeps it in the checkpointed state store, not in memory of one task).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlens.functions.columns import any_present_flag, threshold_label
from orderlens.functions.timestamps import month_start, parse_day_first_strict, parse_iso_time
from orderlens.plans.ingest import type_orders
from orderlens.sources.schemas import ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, SHOP_ORDERS
from orderlens.streaming.upsert import merge_into, read_keyed_table, table_exists
from orderlens.operators.relational import keep_latest


#: Bytes of extract files for each partition of the state.
STATE_BYTES = 16 << 20


def file_stream(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet extract folder as a stream, files taken oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


@contextmanager
def sized_state(spark: SparkSession, source: str) -> Iterator[None]:
    """Queries started within the block cut their state into as many partitions as ``source`` and the cores need.

    Each micro-batch saves every partition, which takes longer than its rows if
    they are few.  There are at most as many partitions as the session has for
    shuffles.  A restarted query keeps the number that its checkpoint holds.
    """
    name, path = "spark.sql.shuffle.partitions", spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    size = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    most = spark.conf.get(name)
    spark.conf.set(name, min(int(most), max(spark.sparkContext.defaultParallelism, -(-size // STATE_BYTES))))
    try:
        yield
    finally:
        spark.conf.set(name, most)


def _start(df: DataFrame, checkpoint: str, trigger: dict, **sink) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
    if "foreach_batch" in sink:
        return writer.outputMode(sink.get("mode", "update")).foreachBatch(sink["foreach_batch"]).start()
    return writer.outputMode("append").format("parquet").option("path", sink["path"]).start()


# ---------------------------------------------------------------- orders ingest


def start_orders_ingest(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Append typed orders to the Parquet table ``target``, exactly once.

    The file sink commits each micro-batch through its own metadata log, so
    files of a batch interrupted by a stop are never visible, and a restart
    from ``checkpoint`` re-runs that batch instead of skipping or doubling it.
    """
    typed = type_orders(file_stream(spark, source, SHOP_ORDERS, max_files_per_trigger)).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date"
    )
    return _start(typed, checkpoint, trigger or {"availableNow": True}, path=target)


def read_ingested_orders(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)


# ---------------------------------------------------------------- review cleaning


def review_tie_break() -> list:
    """Order among versions with equal answer times: larger review id first."""
    return [
        F.col("review_id").desc_nulls_last(),
        F.col("review_score").desc_nulls_last(),
        F.col("review_creation_date").desc_nulls_last(),
        F.col("historical_review").desc(),
    ]


def typed_review_versions(reviews: DataFrame) -> DataFrame:
    """Review versions with parsed answer time (bad text fails) and comment flag."""
    return reviews.select(
        "order_id",
        "review_id",
        "review_score",
        "review_creation_date",
        parse_day_first_strict("review_answer_timestamp", "review answer time").alias("review_answer_timestamp"),
        any_present_flag(["review_comment_title", "review_comment_message"]).alias("historical_review"),
    )


def merge_review_versions_into(versions: DataFrame, target: str, buckets: int = 64) -> None:
    """Upsert typed review versions: per order the latest answer time wins (NULL latest)."""
    merge_into(versions, target, ["order_id"], buckets, latest="review_answer_timestamp", tie_break=review_tie_break())


def start_review_cleaning(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Keep the latest review version per order in ``target`` as review rows stream in."""
    versions = typed_review_versions(file_stream(spark, source, ORDER_REVIEWS, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_review_versions_into(batch, target)

    return _start(versions, checkpoint, trigger or {"availableNow": True}, foreach_batch=merge, mode="append")


def read_clean_reviews(spark: SparkSession, target: str) -> DataFrame:
    """The current review per order and per review id from the maintained table.

    The table holds the latest version per order; the second step (latest
    order per review id) is applied here, so a review id claimed by a later
    order removes the earlier order's row.
    """
    per_order = read_keyed_table(spark, target)
    return keep_latest(per_order, ["review_id"], "review_answer_timestamp", [F.col("order_id").desc_nulls_last()])


# ---------------------------------------------------------------- daily review summary


def start_daily_reviews(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Per creation day: distinct review rows, mean score, positive share.

    Exact repeats are dropped by streaming de-duplication; the per-day result
    (one row per day, a small table) is rewritten after every batch.
    """
    reviews = file_stream(spark, source, ORDER_REVIEWS, max_files_per_trigger).dropDuplicates()
    daily = (
        reviews.withColumn("day", F.to_date(parse_iso_time("review_creation_date")))
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).cast("long").alias("reviews"),
            F.avg(F.col("review_score").cast("double")).alias("mean_score"),
            F.avg(threshold_label("review_score", 4).cast("double")).alias("positive_share"),
        )
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    with sized_state(spark, source):
        return _start(daily, checkpoint, trigger or {"availableNow": True}, foreach_batch=replace, mode="complete")


# ---------------------------------------------------------------- roll-ups


def _upsert_updates(target: str, keys: list[str], finish=None):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch) if finish else batch
        merge_into(rows, target, keys)

    return upsert


def start_items_rollup(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Keep the per-order line roll-up current (every line counts, repeats included)."""
    lines = file_stream(spark, source, ORDER_ITEMS, max_files_per_trigger).where(F.col("order_id").isNotNull())
    state = lines.groupBy("order_id").agg(
        F.sum("price").cast("decimal(28,2)").alias("price"),
        F.sum("freight_value").cast("decimal(28,2)").alias("freight_value"),
        F.max("order_item_id").cast("int").alias("total_items"),
        F.collect_set("product_id").alias("products"),
        F.collect_set("seller_id").alias("sellers"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "order_id", "price", "freight_value", "total_items",
            F.array_join(F.array_sort("products"), ", ").alias("product_id"),
            F.array_join(F.array_sort("sellers"), ", ").alias("seller_id"),
        )

    with sized_state(spark, source):
        return _start(state, checkpoint, trigger or {"availableNow": True},
                      foreach_batch=_upsert_updates(target, ["order_id"], finish))


def start_payments_rollup(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Keep the per-order payment roll-up current; types listed by sequence number."""
    pays = file_stream(spark, source, ORDER_PAYMENTS, max_files_per_trigger).where(F.col("order_id").isNotNull())
    state = pays.groupBy("order_id").agg(
        F.coalesce(F.sum("payment_sequential"), F.lit(0)).cast("long").alias("payment_sequential"),
        F.coalesce(F.sum("payment_installments"), F.lit(0)).cast("long").alias("payment_installments"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast("decimal(28,2)").alias("payment_value"),
        F.collect_list(
            F.when(F.col("payment_type").isNotNull(), F.struct(F.col("payment_sequential").alias("k"), F.col("payment_type").alias("v")))
        ).alias("types"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        ordered = F.transform(F.array_sort("types"), lambda e: e["v"])
        return batch.select(
            "order_id", "payment_sequential", "payment_installments", "payment_value",
            F.when(F.size(ordered) > 0, F.array_join(ordered, " ")).alias("payment_type"),
        )

    with sized_state(spark, source):
        return _start(state, checkpoint, trigger or {"availableNow": True},
                      foreach_batch=_upsert_updates(target, ["order_id"], finish))


def start_orders_by_status(
    spark: SparkSession, source: str, target: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Keep order counts per purchase month and status current; late rows count in their month."""
    orders = file_stream(spark, source, SHOP_ORDERS, max_files_per_trigger)
    counts = (
        orders.withColumn("month", month_start(parse_iso_time("order_purchase_timestamp")))
        .where(F.col("month").isNotNull())
        .groupBy("month", "order_status")
        .agg(F.count(F.lit(1)).cast("long").alias("orders"))
    )
    with sized_state(spark, source):
        return _start(counts, checkpoint, trigger or {"availableNow": True},
                      foreach_batch=_upsert_updates(target, ["month", "order_status"]))


def start_seller_sales(
    spark: SparkSession, source: str, orders: DataFrame, target: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = 1,
) -> list[StreamingQuery]:
    """Keep seller sales per purchase month current from streaming lines and static orders.

    Exact repeated lines count once even when they fall in different batches
    (streaming de-duplication).  Two queries share the source: one sums
    lines, revenue and freight over distinct lines, the other counts
    distinct (seller, month, order) triples; ``read_seller_sales`` joins them.
    """
    months = orders.select(
        "order_id", month_start(parse_iso_time("order_purchase_timestamp")).alias("month")
    ).where(F.col("month").isNotNull())
    lines = file_stream(spark, source, ORDER_ITEMS, max_files_per_trigger).dropDuplicates().join(months, "order_id")
    sums = lines.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("price").cast("decimal(28,2)").alias("revenue"),
        F.sum("freight_value").cast("decimal(28,2)").alias("freight"),
    )
    triples = (
        file_stream(spark, source, ORDER_ITEMS, max_files_per_trigger)
        .select("seller_id", "order_id")
        .join(months, "order_id")
        .dropDuplicates(["seller_id", "month", "order_id"])
        .groupBy("seller_id", "month")
        .agg(F.count(F.lit(1)).cast("long").alias("orders"))
    )
    trig = trigger or {"availableNow": True}
    with sized_state(spark, source):
        return [
            _start(sums, f"{checkpoint}/sums", trig, foreach_batch=_upsert_updates(f"{target}/sums", ["seller_id", "month"])),
            _start(triples, f"{checkpoint}/orders", trig,
                   foreach_batch=_upsert_updates(f"{target}/orders", ["seller_id", "month"])),
        ]


def read_seller_sales(spark: SparkSession, target: str) -> DataFrame:
    sums = read_keyed_table(spark, f"{target}/sums")
    orders = read_keyed_table(spark, f"{target}/orders")
    return orders.join(sums, ["seller_id", "month"], "inner").select(
        "seller_id", "month", "orders", "lines", "revenue", "freight"
    )


def read_maintained(spark: SparkSession, target: str) -> DataFrame:
    """A table maintained by ``merge_into``; empty folders are not tables yet."""
    if not table_exists(spark, target):
        raise FileNotFoundError(f"no maintained table at {target}")
    return read_keyed_table(spark, target)
