"""Histories, drift, contradicting reviews and ranked groups on small made-up tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators.running import running_totals
from orderlens.plans.foresight import monthly_drift
from orderlens.plans.reviews import judge_by_words


def test_running_totals_spread_a_hot_group(spark):
    draw = np.random.default_rng(1)
    rows = [("hot" if i % 3 else f"g{i % 7}", int(draw.integers(0, 50)), int(draw.integers(0, 9)) if i % 5 else None) for i in range(600)] + [(None, 1, 1)]
    table = spark.createDataFrame(rows, "name string, at int, n long")
    found = running_totals(table, "name", [F.col("at")], ["n"]).collect()
    expected = sorted((g, at, sum(m or 0 for h, before, m in rows if h == g and before <= at)) for g, at, _ in rows if g)
    assert sorted(map(tuple, found)) == expected


def test_drift_is_bounded_and_ignores_later_months(spark):
    day = lambda m: dt.date(2020, m, 1)
    rows = [(day(1), 1.0, "a"), (day(1), 2.0, "b"), (day(2), 1.0, "b"), (day(2), 2.0, "a"), (day(3), 9.0, "c"), (day(3), None, None)]
    drift = lambda data: {(r.month, r.feature): r.drift for r in monthly_drift(spark.createDataFrame(data, "month date, x double, y string"), ["x"], ["y"]).collect()}
    found = drift(rows)
    assert found == {(day(2), "x"): 0, (day(2), "y"): 0, (day(3), "x"): 1, (day(3), "y"): 1}
    assert drift(rows[:4]) == {k: v for k, v in found.items() if k[0] < day(3)}
    assert drift([]) == {}


def test_own_score_has_no_say_in_the_text_score(spark):
    # Made-up reviews; the last one praises with a single star.
    good, bad = [("Ótimo produto", 5)] * 4, [("péssimo, não chegou", 1)] * 4
    judge = lambda stars: judge_by_words(spark.createDataFrame(
        [(f"r{i}", "o", text, None, score) for i, (text, score) in enumerate(good + bad + [("ótimo PRODUTO", stars), ("?", 1)])],
        "review_id string, order_id string, review_comment_title string, review_comment_message string, review_score int",
    )).where("review_id = 'r8'").first()
    wrong, right = judge(1), judge(5)
    assert wrong.contradicts and not right.contradicts
    assert wrong.text_score == pytest.approx(right.text_score) and wrong.text_score == pytest.approx(2 * np.log(5))
