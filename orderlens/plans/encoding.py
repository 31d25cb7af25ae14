"""What the model table learns from its orders, kept apart from them.

Indicator levels, category shares and value ranges are learned from one set of
order facts and applied to any other, such as orders without a review or those
of a later month.  They are merged from partial results, so a growing set of
orders is read once: each month adds its own part.  What is learned is small - order
statuses, states and the categories of the name table - and is saved as JSON.
"""

from __future__ import annotations

import json
from collections.abc import Hashable
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import nan_to_null, threshold_label
from orderlens.functions.timestamps import elapsed_days, parse_iso_time
from orderlens.operators.relational import drop_incomplete
from orderlens.plans.orders import REQUIRED_FEATURES, SCALED_FEATURES

#: Indicator prefixes and their columns.
INDICATORS = {"status": "order_status", "state": "customer_state"}
#: What an order must have, beside a category, to be in the model table.
REQUIRED = [c for c in REQUIRED_FEATURES if c != "product_category_name_freq"]


@dataclass(frozen=True)
class Encoding:
    """Levels by indicator prefix without the first one, share by category, least and greatest value by column."""

    levels: dict[str, list[str]]
    shares: dict[str, float]
    ranges: dict[str, list[float | None]]

    def indicator_keys(self) -> list[str]:
        """The indicators in the order in which feature vectors hold them."""
        return sorted(f"{prefix}_{level}" for prefix, levels in self.levels.items() for level in levels)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoding:
        return cls(**json.loads(spark.read.text(path, wholetext=True).first().value))


def with_delivery_days(facts: DataFrame) -> DataFrame:
    days = elapsed_days(parse_iso_time("order_purchase_timestamp"), parse_iso_time("order_delivered_customer_date"))
    return facts.withColumn("time_to_deliver_to_customer", days)


def present(column: str, kind: str) -> Column:
    return nan_to_null(column).isNotNull() if kind in ("double", "float") else F.col(column).isNotNull()


def learn_parts(facts: DataFrame, by: str) -> DataFrame:
    """What the orders of each ``by`` and category add to an encoding.  Ranges are those of complete orders."""
    facts = with_delivery_days(facts)
    kinds = dict(facts.dtypes)
    complete = reduce(Column.__and__, [present(c, kinds[c]) for c in [*REQUIRED, "product_category_name"]])
    value = {c: F.when(complete, nan_to_null(F.col(c).cast("double"))) for c in SCALED_FEATURES}
    return facts.groupBy(by, F.col("product_category_name").alias("category")).agg(
        F.count("product_category_name").alias("orders"),
        *[F.collect_set(F.col(c).cast("string")).alias(prefix) for prefix, c in INDICATORS.items()],
        *[F.min(x).alias(f"{c}_least") for c, x in value.items()],
        *[F.max(x).alias(f"{c}_greatest") for c, x in value.items()],
    )


def merge_parts(parts: DataFrame, by: str) -> dict[Hashable, Encoding]:
    """The encoding of each ``by`` from all its parts; parts of the same category are added up."""
    ends = [f"{c}_{end}" for c in SCALED_FEATURES for end in ("least", "greatest")]
    bounds = [(F.min if end.endswith("_least") else F.max)(end).alias(end) for end in ends]
    every = lambda prefix: F.array_distinct(F.flatten(F.collect_list(prefix))).alias(prefix)
    categories = parts.groupBy(by, "category").agg(F.sum("orders").alias("orders"), *map(every, INDICATORS), *bounds)
    merged = categories.groupBy(by).agg(F.collect_list(F.struct("category", "orders")).alias("counts"), *map(every, INDICATORS), *bounds)
    found = {}
    for row in merged.collect():
        total = sum(c.orders for c in row["counts"])
        found[row[by]] = Encoding(
            {prefix: sorted(row[prefix])[1:] for prefix in INDICATORS},
            {c.category: c.orders / total for c in row["counts"] if c.category is not None},
            {c: [row[f"{c}_least"], row[f"{c}_greatest"]] for c in SCALED_FEATURES},
        )
    return found


def learn_encoding(facts: DataFrame) -> Encoding:
    """The encoding that the model table of these order facts uses."""
    nothing = Encoding({prefix: [] for prefix in INDICATORS}, {}, {c: [None, None] for c in SCALED_FEATURES})
    return merge_parts(learn_parts(facts.withColumn("__all", F.lit(0)), "__all"), "__all").get(0, nothing)


def encode_facts(facts: DataFrame, encoding: Encoding) -> DataFrame:
    """The model table of order facts, by levels, shares and ranges learned from others; columns of the facts that it does not name stay.

    Levels that were not learned give zeros, an unknown category has share 0,
    and values beyond a learned range leave [0, 1].  A column without a range
    or with one value only gives NULL.  Orders that lack a required value drop.
    """
    complete = drop_incomplete(with_delivery_days(facts), [*REQUIRED, "product_category_name"])
    flag = lambda prefix, level: F.coalesce((F.col(INDICATORS[prefix]) == level).cast("int"), F.lit(0))
    flags = [x for prefix, levels in encoding.levels.items() for level in levels for x in (F.lit(f"{prefix}_{level}"), flag(prefix, level))]
    shares = F.create_map(*[F.lit(x) for item in encoding.shares.items() for x in item]).cast("map<string,double>")

    def scaled(column: str) -> Column:
        least, greatest = encoding.ranges[column]
        if least is None or least == greatest:
            return F.lit(None).cast("double")
        return (nan_to_null(F.col(column).cast("double")) - least) / F.lit(greatest - least)

    return complete.withColumns(
        {c: scaled(c) for c in SCALED_FEATURES}
        | {
            "payment_value": F.col("payment_value").cast("double"),
            "product_category_name_freq": F.coalesce(F.element_at(shares, F.col("product_category_name")), F.lit(0.0)),
            "indicators": F.create_map(*flags).cast("map<string,int>"),
            "positive_review": threshold_label("review_score", 4),
        }
    )
