"""How the review model does on orders that came after those it was trained on."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.timestamps import month_start, parse_iso_time
from orderlens.ml.models import BASELINE_PARAMS, fit_family
from orderlens.operators.features import pack_features
from orderlens.operators.metrics import classification_metrics
from orderlens.operators.skew import frequent_keys, lookup_join
from orderlens.plans.encoding import Encoding, encode_facts, learn_parts, merge_parts
from orderlens.plans.orders import FEATURE_COLUMNS, read_order_facts
from orderlens.session import materialize
from orderlens.sources.tables import read_table

PARALLEL_FITS = 8


def with_earlier_purchase(facts: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``customer_history`` is 1 if the buyer had purchased before this order, else 0."""
    buyers = customers.select("customer_id", "customer_unique_id")
    purchases = orders.select("customer_id", parse_iso_time("order_purchase_timestamp").alias("first_purchase")).join(buyers, "customer_id")
    first = purchases.groupBy("customer_unique_id").agg(F.min("first_purchase").alias("first_purchase"))
    frequent = frequent_keys(facts.select("customer_unique_id"), "customer_unique_id")
    joined = lookup_join(facts, first, "customer_unique_id", hot_keys=frequent, salt_columns=["order_id"])
    earlier = parse_iso_time("order_purchase_timestamp") > F.col("first_purchase")
    return joined.withColumn("customer_history", F.coalesce(earlier.cast("int"), F.lit(0))).drop("first_purchase")


def known_from(facts: DataFrame) -> DataFrame:
    """Add ``month``, that of the purchase, and ``known``, the month in which both purchase and review had happened."""
    reviewed = month_start(parse_iso_time("review_creation_date"))
    dated = facts.withColumn("month", month_start(parse_iso_time("order_purchase_timestamp"))).where("month IS NOT NULL")
    return dated.withColumn("known", F.when(reviewed.isNotNull(), F.greatest("month", reviewed)))


def monthly_encodings(facts: DataFrame) -> dict[object, Encoding]:
    """For each month the encoding learned from all orders known before it.

    Every order is read once: what its month adds is handed on to all later months.
    """
    last = facts.agg(F.max("month")).first()[0]
    parts = learn_parts(facts.where(F.col("known") < F.lit(last)), "known")
    later = F.sequence(F.add_months("known", 1), F.lit(last), F.expr("INTERVAL 1 MONTH"))
    return merge_parts(parts.withColumn("month", F.explode(later)), "month")


def validate_by_month(facts: DataFrame) -> DataFrame:
    """Train on the orders known before each month and score that month (see :func:`out_of_time_validation`)."""
    facts = materialize(known_from(facts))

    def features(rows: DataFrame, encoding: Encoding) -> DataFrame:
        packed = pack_features(FEATURE_COLUMNS, "indicators").alias("features")
        return encode_facts(rows, encoding).select("month", packed, F.col("positive_review").cast("double").alias("label"))

    def score(month: object, encoding: Encoding) -> DataFrame | None:
        train = materialize(features(facts.where(F.col("known") < F.lit(month)), encoding).select("features", "label"))
        classes = {row.label: row["count"] for row in train.groupBy("label").count().collect()}
        if len(classes) < 2:
            return None
        rows = sum(classes.values())
        model = fit_family("logistic", BASELINE_PARAMS["logistic"], train)
        scored = model.score(features(facts.where(F.col("month") == F.lit(month)), encoding))
        return scored.select("month", "label", "prediction", F.lit(rows).cast("long").alias("training_rows"))

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        scored = [s for s in pool.map(lambda item: score(*item), sorted(monthly_encodings(facts).items())) if s is not None]
    nothing = facts.limit(0).select("month", F.lit(0.0).alias("label"), F.lit(0).alias("prediction"), F.lit(0).cast("long").alias("training_rows"))
    found = classification_metrics(materialize(reduce(DataFrame.union, scored, nothing)), "label", "prediction", by=["month", "training_rows"])
    return found.select(
        "month", "training_rows", F.col("rows").alias("test_rows"), "accuracy", "macro_precision", "macro_recall", "macro_f1"
    )


def out_of_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month, how a model trained on what was known before it does on the orders of that month.

    Only orders purchased and reviewed in earlier months train the model and
    set its levels, shares and ranges.  Months without complete orders, or with
    one class only before them, have no row.
    """
    orders, customers = read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "customers")
    return validate_by_month(with_earlier_purchase(read_order_facts(spark, data_dir), orders, customers))
