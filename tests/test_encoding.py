"""Learned encodings: equal to the model table, saved and reloaded, and never ahead of their month."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import data_root
from orderlens.plans import encoding, orders, validation
from orderlens.session import materialize


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def facts(spark, folder):
    return materialize(orders.read_order_facts(spark, folder))


def test_own_encoding_gives_the_model_table(spark, facts, tmp_path):
    encoding.learn_encoding(facts).save(spark, str(tmp_path / "saved"))
    learned = encoding.Encoding.load(spark, str(tmp_path / "saved"))
    expected = orders.build_feature_table(facts)
    found = encoding.encode_facts(facts, learned).select(expected.columns)
    rows = lambda df: {r.order_id: r for r in df.collect()}
    a, b = rows(found), rows(expected)
    assert a.keys() == b.keys()
    for key, row in b.items():
        assert a[key].indicators == row.indicators and a[key].positive_review == row.positive_review
        assert [a[key][c] for c in orders.FEATURE_COLUMNS] == pytest.approx([row[c] for c in orders.FEATURE_COLUMNS])


def test_unknown_levels_and_categories_give_zero(facts):
    some = facts.where("customer_state = 'SP'")
    learned = encoding.learn_encoding(some)
    assert learned.levels["state"] == []
    row = encoding.encode_facts(facts.withColumn("product_category_name", F.lit("never seen")), learned).first()
    assert row.product_category_name_freq == 0 and set(row.indicators) == {f"status_{s}" for s in learned.levels["status"]}
    assert encoding.learn_encoding(facts.limit(0)).shares == {}


def test_each_month_is_learned_from_earlier_orders_alone(facts):
    dated = validation.known_from(facts)
    found = validation.monthly_encodings(dated)
    months = sorted(found)
    for month in (months[3], months[-1]):
        created = F.to_date(F.substring("review_creation_date", 1, 10))
        before = dated.where((F.col("month") < F.lit(month)) & (created < F.lit(month)))
        assert found[month] == encoding.learn_encoding(before)
