"""Added features on a small made-up table, against an exact Newton solution."""

from __future__ import annotations

import numpy as np
import pytest

from orderlens.plans.enrichment import compare_feature_sets, order_means, scale_by_training_rows


def least_objective(x: np.ndarray, y: np.ndarray) -> float:
    """The smallest summed log loss plus half the squared coefficients; the intercept is free."""
    wide, ridge = np.hstack([x, np.ones((len(x), 1))]), np.diag([1.0] * x.shape[1] + [0.0])
    w = np.zeros(wide.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-wide @ w))
        w -= np.linalg.solve(wide.T * (p * (1 - p)) @ wide + ridge, wide.T @ (p - y) + ridge @ w)
    return float(np.logaddexp(0, -(2 * y - 1) * (wide @ w)).sum() + w @ ridge @ w / 2)


def test_added_features_lower_the_objective_to_its_least_value(spark):
    draw = np.random.default_rng(5)
    x = draw.random((300, 3))
    y = (x[:, 0] + 2 * x[:, 1] + draw.normal(0, 0.4, 300) > 1.5).astype(float)
    split = np.where(np.arange(300) % 5 == 0, "test", "train")
    rows = [([float(a)], float(b), float(c), float(t), str(s)) for (a, b, c), t, s in zip(x, y, split)]
    table = spark.createDataFrame(rows, "features array<double>, near double, noise double, label double, split string")
    found = {(r.feature_set, r.split): r for r in compare_feature_sets(table, {"base": [], "near": ["near"], "all": ["near", "noise"]}).collect()}
    assert len(found) == 6
    train = split == "train"
    for name, columns in (("base", 1), ("near", 2), ("all", 3)):
        assert found[name, "train"].objective == pytest.approx(least_objective(x[train, :columns], y[train]), rel=1e-6)
        assert found[name, "test"].objective is None and found[name, "test"].rows == 60
    assert found["near", "test"].log_loss < found["base", "test"].log_loss


def test_scaling_looks_at_training_rows_only(spark):
    rows = [("train", 2.0, 7.0, None), ("train", 4.0, 7.0, None), ("train", None, None, None), ("test", 8.0, 9.0, 1.0)]
    table = spark.createDataFrame(rows, "split string, a double, same double, unseen double")
    found = sorted(tuple(r) for r in scale_by_training_rows(table, ["a", "same", "unseen"]).collect())
    assert found == [("test", 3.0, 0.0, 0.0), ("train", 0.0, 0.0, 0.0), ("train", 0.0, 0.0, 0.0), ("train", 1.0, 0.0, 0.0)]


def test_several_sellers_count_by_their_mean(spark):
    rows = [("o1", 1, None), ("o1", 4, 2.0), ("o2", None, None)]
    found = order_means(spark.createDataFrame(rows, "order_id string, n long, score double"), ["n", "score"]).collect()
    assert sorted(map(tuple, found)) == [("o1", 2.5, 2.0), ("o2", None, None)]
