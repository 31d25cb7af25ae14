"""Jobs around the model table: splits, folds, feature vectors and a rule baseline.

The rule baseline predicts a positive review when the order was delivered no
later than its estimated date.  It needs no training, so its metrics can be
stated exactly, and it is the yardstick the learned models must beat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import threshold_label
from orderlens.functions.timestamps import parse_iso_time
from orderlens.operators.features import pack_features
from orderlens.operators.metrics import accuracy, classification_metrics, confusion_matrix
from orderlens.operators.sampling import sampled_split as sampled_split_of
from orderlens.operators.sampling import stratified_folds as stratified_folds_of
from orderlens.operators.sampling import stratified_split as stratified_split_of
from orderlens.plans.orders import (
    FEATURE_COLUMNS,
    ORDER_FACTS_SQL,
    REQUIRED_FEATURES,
    SCALED_FEATURES,
    read_feature_table,
    read_order_facts,
)
from orderlens.plans.sqlparts import elapsed_days as sql_days
from orderlens.session import materialize
from orderlens.plans.sqlparts import iso_time

SEED = 2024
TEST_SHARE = 0.2
FOLDS = 3


def rule_predictions(facts: DataFrame) -> DataFrame:
    """Label (score at least 4) and the on-time-delivery prediction per order fact."""
    delivered = parse_iso_time("order_delivered_customer_date")
    estimated = parse_iso_time("order_estimated_delivery_date")
    on_time = F.when(delivered.isNotNull() & estimated.isNotNull() & (delivered <= estimated), 1).otherwise(0)
    return facts.select(
        "order_id",
        "customer_state",
        threshold_label("review_score", 4).alias("label"),
        on_time.cast("int").alias("prediction"),
    )


def assemble(feature_table: DataFrame) -> DataFrame:
    """order_id, the feature vector as ARRAY<DOUBLE> (NULL as 0.0) and the label as DOUBLE."""
    return feature_table.select(
        "order_id",
        pack_features(FEATURE_COLUMNS, "indicators").alias("features"),
        F.col("positive_review").cast("double").alias("label"),
    )


def split_model_table(feature_table: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """The model table with ``split`` = train or test (exact stratified quotas).

    The table is materialized first: class sizes and the ranking both read it.
    """
    return stratified_split_of(materialize(feature_table), "positive_review", "order_id", test_share, seed)


# ---------------------------------------------------------------- jobs


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One numeric feature vector per order of the model table, beside the label."""
    return assemble(read_feature_table(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the model table keeping the class proportions."""
    split = split_model_table(read_feature_table(spark, data_dir))
    return split.select("order_id", "positive_review", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three stratified folds over the training rows."""
    train = split_model_table(read_feature_table(spark, data_dir)).where(F.col("split") == "train")
    train = materialize(train.select("order_id", "positive_review"))
    folded = stratified_folds_of(train, "positive_review", "order_id", FOLDS, SEED)
    return folded.select("order_id", "positive_review", "fold")


def sampled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast approximate split: each row to test with probability 0.2."""
    ft = read_feature_table(spark, data_dir).select("order_id", "positive_review")
    return sampled_split_of(ft, "order_id", TEST_SHARE, SEED)


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the on-time-delivery rule over the order facts."""
    return accuracy(rule_predictions(read_order_facts(spark, data_dir)), "label", "prediction")


def rule_macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro precision, recall and F1 of the rule."""
    m = classification_metrics(rule_predictions(read_order_facts(spark, data_dir)), "label", "prediction")
    return m.select("accuracy", "macro_precision", "macro_recall", "macro_f1")


def rule_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (actual, predicted) pair of the rule, zero-filled."""
    return confusion_matrix(rule_predictions(read_order_facts(spark, data_dir)), "label", "prediction")


def rule_metrics_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule's accuracy and macro metrics per buyer state."""
    m = classification_metrics(
        rule_predictions(read_order_facts(spark, data_dir)), "label", "prediction", by=["customer_state"]
    )
    return m.select("customer_state", "rows", "accuracy", "macro_precision", "macro_recall", "macro_f1")


# ---------------------------------------------------------------- reference SQL


def _present(c: str, floats: bool) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))" if floats else f"({c} IS NOT NULL)"


_FLOAT_FEATURES = {"product_weight_g", "product_photos_qty", "time_to_deliver_to_customer"}

FEATURE_TABLE_SQL = f"""
WITH f AS (
  SELECT *, {sql_days(iso_time('order_purchase_timestamp'), iso_time('order_delivered_customer_date'))}
            AS time_to_deliver_to_customer
  FROM ({ORDER_FACTS_SQL})),
lv AS (
  SELECT list_sort(list(DISTINCT order_status) FILTER (WHERE order_status IS NOT NULL))[2:] AS st,
         list_sort(list(DISTINCT customer_state) FILTER (WHERE customer_state IS NOT NULL))[2:] AS cs
  FROM f),
fq AS (
  SELECT product_category_name, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS product_category_name_freq
  FROM f WHERE product_category_name IS NOT NULL GROUP BY product_category_name),
g AS (
  SELECT f.*, fq.product_category_name_freq,
         map_from_entries(list_concat(
           list_transform(lv.st, lambda v: {{'key': 'status_' || v, 'value': CASE WHEN f.order_status = v THEN 1 ELSE 0 END}}),
           list_transform(lv.cs, lambda v: {{'key': 'state_' || v, 'value': CASE WHEN f.customer_state = v THEN 1 ELSE 0 END}})
         )) AS indicators
  FROM f CROSS JOIN lv LEFT JOIN fq ON fq.product_category_name = f.product_category_name),
h AS (
  SELECT * FROM g WHERE {' AND '.join(_present(c, c in _FLOAT_FEATURES) for c in REQUIRED_FEATURES)}),
mm AS (
  SELECT {', '.join(f'min(CAST({c} AS DOUBLE)) AS mn_{c}, max(CAST({c} AS DOUBLE)) AS mx_{c}' for c in SCALED_FEATURES)}
  FROM h)
SELECT order_id,
       {', '.join(f'CASE WHEN mx_{c} = mn_{c} THEN NULL ELSE (CAST({c} AS DOUBLE) - mn_{c}) / (mx_{c} - mn_{c}) END AS {c}' for c in SCALED_FEATURES)},
       CAST(total_items AS INTEGER) AS total_items, CAST(payment_value AS DOUBLE) AS payment_value,
       CAST(customer_history AS INTEGER) AS customer_history, product_category_name_freq, indicators,
       CASE WHEN review_score >= 4 THEN 1 ELSE 0 END AS positive_review
FROM h CROSS JOIN mm
"""

CLASS_BALANCE_SQL = f"""
SELECT count(*) AS rows, coalesce(sum(positive_review), 0) AS positives,
       CAST(sum(positive_review) AS DOUBLE) / NULLIF(count(*), 0) AS positive_share
FROM ({FEATURE_TABLE_SQL})
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT order_id,
       list_concat([{', '.join(f'coalesce(CAST({c} AS DOUBLE), 0.0)' for c in FEATURE_COLUMNS)}],
                   list_transform(list_sort(map_entries(indicators)), lambda e: coalesce(CAST(e.value AS DOUBLE), 0.0)))
         AS features,
       CAST(positive_review AS DOUBLE) AS label
FROM ({FEATURE_TABLE_SQL})
"""

STRATIFIED_SPLIT_SQL = f"""
WITH ft AS (SELECT order_id, positive_review FROM ({FEATURE_TABLE_SQL})),
sz AS (SELECT positive_review, count(*) AS n FROM ft GROUP BY positive_review),
q0 AS (SELECT positive_review, n, floor(n * {TEST_SHARE}) AS base, n * {TEST_SHARE} - floor(n * {TEST_SHARE}) AS frac FROM sz),
q AS (SELECT positive_review,
             base + CASE WHEN row_number() OVER (ORDER BY frac DESC, CAST(positive_review AS VARCHAR))
                          <= (SELECT ceil(sum(n) * {TEST_SHARE}) - sum(base) FROM q0) THEN 1 ELSE 0 END AS quota
      FROM q0),
r AS (SELECT order_id, positive_review,
             row_number() OVER (PARTITION BY positive_review ORDER BY md5('{SEED}:' || order_id), order_id) AS rk
      FROM ft)
SELECT r.order_id, r.positive_review, CASE WHEN r.rk <= q.quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN q USING (positive_review)
"""

STRATIFIED_FOLDS_SQL = f"""
WITH tr AS (SELECT order_id, positive_review FROM ({STRATIFIED_SPLIT_SQL}) WHERE split = 'train')
SELECT order_id, positive_review,
       CAST((row_number() OVER (PARTITION BY positive_review ORDER BY md5('{SEED}:fold:' || order_id), order_id) - 1) % {FOLDS}
            AS INTEGER) AS fold
FROM tr
"""

SAMPLED_SPLIT_SQL = f"""
SELECT order_id, positive_review,
       CASE WHEN CAST(('0x' || substr(md5('{SEED}:' || order_id), 1, 13))::BIGINT AS DOUBLE) / {float(16**13)} < {TEST_SHARE}
            THEN 'test' ELSE 'train' END AS split
FROM ({FEATURE_TABLE_SQL})
"""

_RULE = f"""
SELECT order_id, customer_state, CASE WHEN review_score >= 4 THEN 1 ELSE 0 END AS label,
       CASE WHEN d IS NOT NULL AND e IS NOT NULL AND d <= e THEN 1 ELSE 0 END AS prediction
FROM (SELECT *, {iso_time('order_delivered_customer_date')} AS d, {iso_time('order_estimated_delivery_date')} AS e
      FROM ({ORDER_FACTS_SQL}))
"""

RULE_ACCURACY_SQL = f"""
SELECT count(*) AS rows, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM ({_RULE})
"""

RULE_CONFUSION_MATRIX_SQL = f"""
SELECT g.actual, g.predicted, count(r.order_id) AS rows
FROM (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(actual, predicted)) g
LEFT JOIN ({_RULE}) r ON r.label = g.actual AND r.prediction = g.predicted
GROUP BY g.actual, g.predicted
"""


def _macro_sql(by: str | None) -> str:
    grp = f"{by}, " if by else ""
    part = f"PARTITION BY {by}" if by else ""
    join_on = f"USING ({by})" if by else "ON TRUE"
    return f"""
WITH r AS ({_RULE}),
cls AS (SELECT DISTINCT {grp}label AS c FROM r UNION SELECT DISTINCT {grp}prediction FROM r),
pc AS (
  SELECT {'cls.' + by + ', ' if by else ''}cls.c,
         (SELECT count(*) FROM r WHERE r.label = cls.c AND r.prediction = cls.c {f'AND r.{by} IS NOT DISTINCT FROM cls.{by}' if by else ''}) AS tp,
         (SELECT count(*) FROM r WHERE r.prediction = cls.c {f'AND r.{by} IS NOT DISTINCT FROM cls.{by}' if by else ''}) AS pp,
         (SELECT count(*) FROM r WHERE r.label = cls.c {f'AND r.{by} IS NOT DISTINCT FROM cls.{by}' if by else ''}) AS ap
  FROM cls),
m AS (
  SELECT {grp}avg(p) AS macro_precision, avg(rc) AS macro_recall,
         avg(CASE WHEN p + rc = 0 THEN 0.0 ELSE 2 * p * rc / (p + rc) END) AS macro_f1
  FROM (SELECT {grp}CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS p,
               CASE WHEN ap = 0 THEN 0.0 ELSE tp / ap END AS rc FROM pc)
  {'GROUP BY ' + by if by else ''}),
a AS (SELECT {grp}count(*) AS rows, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy
      FROM r {'GROUP BY ' + by if by else ''})
SELECT {'a.' + by + ', ' if by else ''}a.rows, a.accuracy, m.macro_precision, m.macro_recall, m.macro_f1
FROM a JOIN m {f'ON a.{by} IS NOT DISTINCT FROM m.{by}' if by else 'ON TRUE'}
"""


RULE_MACRO_METRICS_SQL = _macro_sql(None)
RULE_METRICS_BY_STATE_SQL = _macro_sql("customer_state")
