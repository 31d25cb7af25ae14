"""Profiling and key-audit jobs over the raw extracts and the order facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import profile as P
from orderlens.operators.distributions import value_counts as value_counts_of
from orderlens.operators.relational import top_groups
from orderlens.plans.orders import FACT_COLUMNS, ORDER_FACTS_SQL, read_order_facts
from orderlens.sources.schemas import MARKETPLACE_TABLES, TABLE_SCHEMAS
from orderlens.sources.tables import read_table, table_path

# Numeric columns described per table.
NUMERIC_DESCRIBED = {
    "products": [
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ],
    "order_items": ["order_item_id", "price", "freight_value"],
    "order_payments": ["payment_sequential", "payment_installments", "payment_value"],
    "order_reviews": ["review_score"],
}

# Keys audited per table; a key set is a list of columns.
AUDITED_KEYS = {
    "shop_orders": [["order_id"]],
    "customers": [["customer_id"], ["customer_unique_id"]],
    "order_items": [["order_id"], ["product_id"], ["seller_id"], ["order_id", "order_item_id"]],
    "order_payments": [["order_id"], ["order_id", "payment_sequential"]],
    "order_reviews": [["order_id"], ["review_id"], ["review_id", "order_id"]],
    "products": [["product_id"]],
    "sellers": [["seller_id"]],
}

# Columns of the order facts whose repeats confirm (or not) the order grain.
JOIN_COLUMNS = ["order_id", "review_id", "customer_id", "customer_unique_id", "product_id", "seller_id"]


def _all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in MARKETPLACE_TABLES}


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and non-null count of every column of the nine extracts."""
    return P.schema_profile({name: spark.read.parquet(table_path(data_dir, name)) for name in MARKETPLACE_TABLES})


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the nine extracts."""
    return P.null_counts(_all_tables(spark, data_dir))


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the order facts, with their percentage."""
    return P.missing_summary(read_order_facts(spark, data_dir))


def _described(spark: SparkSession, data_dir: str) -> dict:
    return {t: (read_table(spark, data_dir, t).select(*cols), cols) for t, cols in NUMERIC_DESCRIBED.items()}


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of the numeric columns."""
    return P.describe_numeric(_described(spark, data_dir))


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``describe_numeric`` with approximate quartiles (bounded memory)."""
    return P.describe_numeric(_described(spark, data_dir), approx=True)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values, most frequent value and its rows per orders column."""
    return P.describe_categorical(read_table(spark, data_dir, "shop_orders"))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating a key already seen, per table and audited key set."""
    parts = [
        P.duplicate_count(read_table(spark, data_dir, t), keys, table=t) for t, keys in AUDITED_KEYS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of the join columns in the order facts."""
    return P.distinct_audit(read_order_facts(spark, data_dir), JOIN_COLUMNS)


def sellers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers per seller state."""
    s = read_table(spark, data_dir, "sellers")
    return value_counts_of(s, "seller_state").select(
        F.col("value").alias("seller_state"), F.col("rows").alias("sellers")
    )


def top_seller_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten seller states with most sellers, ranked."""
    per_state = sellers_per_state(spark, data_dir)
    return top_groups(per_state, "seller_state", "sellers", 10).select(
        F.col("rank").cast("int"), "seller_state", "sellers"
    )


# ---------------------------------------------------------------- reference SQL


def _dtype_name(dtype) -> str:
    return dtype.simpleString().lower()


def _nn(col: str, dtype: str) -> str:
    if dtype in ("double", "float"):
        return f"count(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"
    return f"count({col})"


SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {i} AS position, '{f.name}' AS column_name, "
    f"'{_dtype_name(f.dataType)}' AS data_type, {_nn(f.name, _dtype_name(f.dataType))} AS non_null, "
    f"count(*) AS rows FROM {t}"
    for t in MARKETPLACE_TABLES
    for i, f in enumerate(TABLE_SCHEMAS[t].fields)
)

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"count(*) - {_nn(f.name, _dtype_name(f.dataType))} AS missing FROM {t}"
    for t in MARKETPLACE_TABLES
    for f in TABLE_SCHEMAS[t].fields
)


def _describe_sql(approx: bool) -> str:
    parts = []
    for t, cols in NUMERIC_DESCRIBED.items():
        for c in cols:
            x = f"(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END)"
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({x}) AS count, avg({x}) AS mean, "
                f"stddev_samp({x}) AS std, min({x}) AS min, quantile_cont({x}, 0.25) AS q1, "
                f"quantile_cont({x}, 0.5) AS median, quantile_cont({x}, 0.75) AS q3, max({x}) AS max FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_SQL = _describe_sql(approx=False)

DESCRIBE_CATEGORICAL_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  (SELECT count({c}) FROM shop_orders) AS count,
  (SELECT count(DISTINCT {c}) FROM shop_orders) AS distinct,
  (SELECT {c} FROM shop_orders WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} ASC LIMIT 1) AS top,
  (SELECT count(*) FROM shop_orders WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1) AS freq"""
    for c in [f.name for f in TABLE_SCHEMAS["shop_orders"].fields]
)

DUPLICATE_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(keys)}' AS key_columns, "
    f"(SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {t})) AS duplicates"
    for t, key_sets in AUDITED_KEYS.items()
    for keys in key_sets
)

JOIN_KEY_AUDIT_SQL = f"WITH f AS ({ORDER_FACTS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - (SELECT count(*) FROM (SELECT DISTINCT {c} FROM f)) AS duplicates FROM f"
    for c in JOIN_COLUMNS
)

_FACT_FLOATS = set(NUMERIC_DESCRIBED["products"])

MISSING_SUMMARY_SQL = f"WITH f AS ({ORDER_FACTS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - {_nn(c, 'double' if c in _FACT_FLOATS else 'other')} AS missing, "
    f"100.0 * (count(*) - {_nn(c, 'double' if c in _FACT_FLOATS else 'other')}) / NULLIF(count(*), 0) AS percent FROM f"
    for c in FACT_COLUMNS
)


SELLERS_PER_STATE_SQL = """
SELECT seller_state, count(*) AS sellers FROM sellers WHERE seller_state IS NOT NULL GROUP BY seller_state
"""

TOP_SELLER_STATES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sellers DESC, seller_state) AS INTEGER) AS rank, seller_state, sellers
FROM ({SELLERS_PER_STATE_SQL}) ORDER BY sellers DESC, seller_state LIMIT 10
"""
