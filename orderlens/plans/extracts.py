"""Jobs that read marketplace tables from CSV extracts.

Review extracts carry free text with quoted line breaks and doubled quotes,
so they are read with ``multiLine``; customer extracts are plain and stay
splittable.  Both bind columns by header name and keep zip prefixes as text.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.csv import read_csv_extract, read_csv_inferred
from orderlens.sources.schemas import CUSTOMERS, ORDER_REVIEWS


def reviews_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Review rows from a headed CSV extract, one record per quoted row."""
    return read_csv_extract(spark, path, ORDER_REVIEWS, multi_line=True)


def customers_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Customer rows from a headed CSV extract, zip prefixes kept as text.

    Only the empty unquoted field is missing here: ``NA`` is a real state
    code in customer data, so the usual missing-value tokens are kept as text.
    """
    return read_csv_extract(spark, path, CUSTOMERS, missing_tokens=(), multi_line=False)


def describe_extracts(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Load CSV extracts, given by table name, without a declared schema: the type of each column and its number of values."""

    def describe(table: str, loaded: DataFrame) -> DataFrame:
        counts = loaded.agg(*[F.count(f"`{c}`").alias(f"n{i}") for i, c in enumerate(loaded.columns)])
        column = lambda i, name, kind: F.struct(
            F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"), F.col(f"n{i}").alias("present")
        )
        return counts.select(F.inline(F.array(*[column(i, *field) for i, field in enumerate(loaded.dtypes)])))

    return reduce(DataFrame.union, [describe(table, read_csv_inferred(spark, path)) for table, path in paths.items()])
