"""Hand-built tables for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.functions.columns import any_present_flag, ordered_concat, sorted_distinct_concat, threshold_label
from orderlens.functions.timestamps import elapsed_days, parse_day_first_strict, parse_iso_time
from orderlens.operators.distributions import histogram
from orderlens.operators.features import frequency_encode, indicator_map, min_max_scale, pack_features
from orderlens.operators.metrics import classification_metrics, confusion_matrix
from orderlens.operators.profile import describe_categorical, describe_numeric, duplicate_count, null_counts
from orderlens.operators.relational import group_count_flag, translate_column
from orderlens.operators.sampling import stratified_folds, stratified_split
from orderlens.operators.skew import lookup_join
from orderlens.plans.orders import rollup_order_lines, rollup_payment_rows
from orderlens.plans.reviews import clean_review_versions
from orderlens.session import checkpoint_root
from orderlens.sources.schemas import ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS


def test_iso_parse_is_lenient(spark):
    df = spark.createDataFrame(
        [("2021-01-15 13:34:07",), ("2021-01-15T13:34:07",), ("0000-00-00 00:00:00",), ("n/a",), ("",),
         ("2021-02-30 00:00:00",), ("2021-0l-15 13:34:07",), (" 2021-01-15 13:34:07",), (None,),
         ("2021-01-15 13:34:60",), ("2021-01-15 13:34:07\n",)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_iso_time("t")).collect()]
    assert got[:2] == [dt.datetime(2021, 1, 15, 13, 34, 7)] * 2
    assert got[2:] == [None] * 9


def test_day_first_parse_accepts_unpadded_and_fails_on_junk(spark):
    ok = spark.createDataFrame([("3/1/2018 7:05",), ("03/01/2018 07:05",), (None,)], "t string")
    got = [r[0] for r in ok.select(parse_day_first_strict("t")).collect()]
    assert got == [dt.datetime(2018, 1, 3, 7, 5), dt.datetime(2018, 1, 3, 7, 5), None]
    for bad in ["junk", "", "31/2/2022 10:00", " 3/1/2018 7:05", "3/1/2018 7:05\n"]:
        df = spark.createDataFrame([(bad,)], "t string")
        with pytest.raises(Exception, match="unparseable"):
            df.select(parse_day_first_strict("t")).collect()


def test_elapsed_days_keeps_sign_and_fraction(spark):
    df = spark.createDataFrame([("2021-01-01 00:00:00", "2021-01-03 12:00:00")], "a string, b string")
    a, b = parse_iso_time("a"), parse_iso_time("b")
    row = df.select(elapsed_days(a, b).alias("f"), elapsed_days(b, a).alias("r")).first()
    assert (row.f, row.r) == (2.5, -2.5)


def test_flags_and_labels(spark):
    df = spark.createDataFrame(
        [("t", None, 3.0), (None, "m", 4.0), (None, None, 5.0), ("", None, None), (None, None, float("nan"))],
        "title string, msg string, score double",
    )
    rows = df.select(any_present_flag(["title", "msg"]).alias("h"), threshold_label("score", 4).alias("p")).collect()
    assert [r.h for r in rows] == [1, 1, 0, 1, 0]
    assert [r.p for r in rows] == [0, 1, 1, 0, 0]


def test_sorted_distinct_and_ordered_concat(spark):
    df = spark.createDataFrame([("o", "9", 2, "voucher"), ("o", "10", 1, "card"), ("o", "9", 3, "voucher")],
                               "k string, v string, s int, t string")
    row = df.groupBy("k").agg(sorted_distinct_concat("v").alias("a"), ordered_concat("t", "s").alias("b")).first()
    assert row.a == "10, 9"
    assert row.b == "card voucher voucher"


def test_review_cleaning_has_no_fallback(spark):
    rows = [
        ("r1", "o1", 5, None, None, "2021-01-01 00:00:00", "1/1/2021 10:00"),
        ("r2", "o1", 1, None, None, "2021-01-02 00:00:00", "2/1/2021 10:00"),
        ("r2", "o2", 3, "t", None, "2021-01-03 00:00:00", "3/1/2021 10:00"),
        ("r3", "o3", 4, None, None, "2021-01-03 00:00:00", None),
        ("r4", "o3", 2, None, None, "2021-01-03 00:00:00", "9/1/2021 10:00"),
        ("r3", "o3", 4, None, None, "2021-01-03 00:00:00", None),
    ]
    got = {r.order_id: (r.review_id, r.historical_review) for r in clean_review_versions(
        spark.createDataFrame(rows, ORDER_REVIEWS)).collect()}
    # o1 keeps r2 in step 1 but loses it to o2 in step 2 and does not fall back to r1;
    # a missing answer time counts as the latest version.
    assert got == {"o2": ("r2", 1), "o3": ("r3", 0)}


def test_rollups_keep_source_rules(spark):
    items = spark.createDataFrame(
        [("o1", 1, "p9", "s1", "2021-01-01 00:00:00", Decimal("1.50"), Decimal("0.00")),
         ("o1", 5, "p10", "s1", "junk", Decimal("2.25"), Decimal("1.00")),
         ("o1", 5, "p10", "s1", "junk", Decimal("2.25"), Decimal("1.00"))],
        ORDER_ITEMS,
    )
    r = rollup_order_lines(items).first()
    assert (r.price, r.freight_value, r.total_items) == (Decimal("6.00"), Decimal("2.00"), 5)
    assert (r.product_id, r.seller_id) == ("p10, p9", "s1")
    assert r.shipping_limit_date == dt.datetime(2021, 1, 1)
    pays = spark.createDataFrame(
        [("o1", 2, "voucher", 1, Decimal("10.00")), ("o1", 1, "card", 3, Decimal("5.00")),
         ("o1", 3, "voucher", 0, Decimal("0.00")), ("o2", 1, "card", None, None)],
        ORDER_PAYMENTS,
    )
    got = {r.order_id: r for r in rollup_payment_rows(pays).collect()}
    assert got["o1"].payment_sequential == 6 and got["o1"].payment_type == "card voucher voucher"
    assert got["o2"].payment_value == Decimal("0.00") and got["o2"].payment_installments == 0


def test_returning_buyer_flag(spark):
    df = spark.createDataFrame([("c1", "u1"), ("c2", "u1"), ("c3", "u2"), ("c4", None), ("c5", None)],
                               "customer_id string, customer_unique_id string")
    got = dict(group_count_flag(df, "customer_unique_id", "h", counted="customer_id")
               .select("customer_id", "h").collect())
    assert got == {"c1": 1, "c2": 1, "c3": 0, "c4": 0, "c5": 0}


def test_lookup_join_equals_plain_join_with_hot_keys(spark):
    facts = spark.range(3000).select(
        F.col("id").alias("row"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("k"),
    )
    lookup = spark.range(40).select(F.col("id").cast("string").alias("k"), (F.col("id") * 10).alias("v"))
    lookup = lookup.union(spark.createDataFrame([("hot", -1)], "k string, v long"))
    hot = spark.createDataFrame([("hot",), ("7",)], "k string")
    for how in ("left", "inner"):
        a = sorted(lookup_join(facts, lookup, "k", how, hot_keys=hot).collect())
        b = sorted(facts.join(lookup, "k", how).select("row", "k", "v").collect())
        assert a == b


def test_translation_is_exact_text(spark):
    products = spark.createDataFrame([("p1", "casa"), ("p2", "casa "), ("p3", None)],
                                     "product_id string, product_category_name string")
    names = spark.createDataFrame([("casa", "home"), ("x", "unused")], "product_category_name string, en string")
    got = translate_column(products, names, "product_category_name", "en").collect()
    assert [(r.product_id, r.product_category_name) for r in got] == [("p1", "home")]


def test_histogram_edges_and_range(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (5.0,), (10.0,), (11.0,), (None,)], "x double")
    got = [(r.bin, r.orders) for r in histogram(df, "x", 2, lo=0.0, hi=10.0).orderBy("bin").collect()]
    assert got == [(0, 1), (1, 2)]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = histogram(const, "x", 4).orderBy("bin").collect()
    assert (rows[0].lower, rows[-1].upper) == (2.5, 3.5) and sum(r.orders for r in rows) == 2


def test_encoders(spark):
    df = spark.createDataFrame([("a", 2.0), ("b", 4.0), ("c", 6.0), (None, None), ("a", 4.0)], "s string, x double")
    ind = {r.s: r.m for r in indicator_map(df, {"v": "s"}, "m").collect()}
    assert ind["a"] == {"v_b": 0, "v_c": 0} and ind[None] == {"v_b": 0, "v_c": 0} and ind["c"]["v_c"] == 1
    freq = sorted((r.s, r.f) for r in frequency_encode(df, "s", "f").collect() if r.s)
    assert freq == [("a", 0.5), ("a", 0.5), ("b", 0.25), ("c", 0.25)]
    scaled = sorted(r.x for r in min_max_scale(df, ["x"]).collect() if r.x is not None)
    assert scaled == [0.0, 0.5, 0.5, 1.0]
    const = spark.createDataFrame([(1.0,), (1.0,)], "x double")
    assert [r.x for r in min_max_scale(const, ["x"]).collect()] == [None, None]
    packed = df.select(pack_features(["x"], None).alias("f")).collect()
    assert packed[3].f == [0.0]


def test_profiles(spark):
    df = spark.createDataFrame([(1.0, "b"), (float("nan"), "a"), (None, "b"), (4.0, "a"), (10.0, None)],
                               "x double, s string")
    nulls = {r.column_name: r.missing for r in null_counts({"t": df}).collect()}
    assert nulls == {"x": 2, "s": 1}
    q = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    d = describe_numeric({"t": (q, ["x"])}).first()
    assert (d.mean, round(d.std, 6), d.q1, d.median, d.q3) == (4.0, 4.082483, 1.75, 2.5, 4.75)
    c = describe_categorical(df.select("s")).first()
    assert (c["count"], c["distinct"], c["top"], c["freq"]) == (4, 2, "a", 2)
    keys = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    assert duplicate_count(keys, [["k"]]).first().duplicates == 2


def test_exact_quartiles_with_a_frequent_value_and_empty_columns(spark):
    draw = np.random.default_rng(3)
    many = [7.0] * 200 + draw.normal(5, 9, 401).tolist()
    rows = [(x, None, 2.5 if i == 9 else None) for i, x in enumerate(many)] + [(None, float("nan"), None)]
    table = spark.createDataFrame(rows, "many double, none double, one double").repartition(5)
    found = {r.column_name: (r["count"], r.q1, r.median, r.q3) for r in describe_numeric({"t": (table, table.columns)}).collect()}
    assert found["none"] == (0, None, None, None) and found["one"] == (1, 2.5, 2.5, 2.5)
    assert found["many"] == (601, *[pytest.approx(q) for q in np.quantile(many, [0.25, 0.5, 0.75])])


def test_exact_stratified_split_and_folds(spark):
    df = spark.range(100).select(F.col("id").cast("string").alias("key"),
                                 F.when(F.col("id") < 80, 1).otherwise(0).alias("y"))
    counts = {}
    for parts in (1, 7):
        split = stratified_split(df.repartition(parts), "y", "key", 0.2, 2024)
        counts[parts] = sorted((r.key, r.split) for r in split.collect())
    assert counts[1] == counts[7]
    test = [k for k, s in counts[1] if s == "test"]
    by_class = {0: 0, 1: 0}
    for k in test:
        by_class[1 if int(k) < 80 else 0] += 1
    assert by_class == {1: 16, 0: 4}
    folds = stratified_folds(df, "y", "key", 3, 2024).groupBy("y", "fold").count().collect()
    sizes = {}
    for r in folds:
        sizes.setdefault(r.y, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in sizes.values())


def test_macro_metrics_and_confusion(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 1), (0, 1)], "label int, prediction int")
    m = classification_metrics(df, "label", "prediction").first()
    assert m.accuracy == 0.75 and m.macro_precision == 0.375 and m.macro_recall == 0.5
    assert abs(m.macro_f1 - 3 / 7) < 1e-12
    cm = {(r.actual, r.predicted): r.rows for r in confusion_matrix(df, "label", "prediction").collect()}
    assert cm == {(0, 0): 0, (0, 1): 1, (1, 0): 0, (1, 1): 3}


def test_indicators_take_any_number_of_levels(spark):
    df = spark.range(1500).select(F.concat(F.lit("v"), "id").alias("level"))
    sizes = indicator_map(df, {"l": "level"}).select(F.size("indicators").alias("n"), F.array_max(F.map_values("indicators")).alias("on"))
    assert sizes.groupBy("n").agg(F.sum("on")).collect() == [(1499, 1499)]


def test_stratified_split_takes_any_number_of_classes(spark):
    df = spark.range(6000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 1500).alias("label"))
    per_class = stratified_split(df, "label", "key", 0.25).where("split = 'test'").groupBy("label").count()
    assert per_class.groupBy("count").count().collect() == [(1, 1500)]


def test_a_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
