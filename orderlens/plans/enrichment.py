"""Whether data that the review model leaves out would make it better.

The model table knows neither where buyer and seller live nor how either of
them did before.  ``richer_feature_gain`` adds these step by step and fits the
same regression each time, so that the gain can be weighed against the cost of
keeping more data up to date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.ml.models import BASELINE_PARAMS, FittedModel, fit_family
from orderlens.operators.metrics import classification_metrics
from orderlens.plans.foresight import history_at_purchase
from orderlens.plans.prediction import ReviewModels
from orderlens.plans.sales import buyer_seller_distance
from orderlens.session import materialize

LOCATION = ["distance_km"]
HISTORY = ["buyer_orders", "deliveries", "late_deliveries", "reviews", "mean_score"]
#: Least chance that a loss is taken of, so that a sure but wrong prediction has a finite one.
FLOOR = 1e-16


def order_means(values: DataFrame, columns: list[str]) -> DataFrame:
    """One row per order: the mean of each column over its sellers, nulls left out."""
    return values.groupBy("order_id").agg(*[F.avg(c).alias(c) for c in columns])


def scale_by_training_rows(table: DataFrame, columns: list[str]) -> DataFrame:
    """Columns as (x - min) / (max - min) of the rows with ``split`` train; missing values and constant columns become 0."""
    seen = lambda c: F.when(F.col("split") == "train", F.col(c))
    ends = table.agg(*[end(seen(c)).alias(f"{name}_{c}") for c in columns for name, end in (("least", F.min), ("greatest", F.max))]).first()
    scaled = lambda c: F.try_divide(F.col(c) - F.lit(ends[f"least_{c}"]), F.lit(ends[f"greatest_{c}"]) - F.lit(ends[f"least_{c}"]))
    return table.withColumns({c: F.coalesce(scaled(c).cast("double"), F.lit(0.0)) for c in columns})


def compare_feature_sets(table: DataFrame, sets: dict[str, list[str]], fitted: dict[str, FittedModel] | None = None) -> DataFrame:
    """Fit the baseline regression to the training rows with each set of added columns, and judge it on both splits.

    ``table`` has ``features``, ``label``, ``split`` and the added columns.
    ``objective`` is what the fit minimises: the summed log loss of the training
    rows plus half the squared coefficients over C.  Sets that are in ``fitted``
    already have a model.  Without training rows of both classes nothing can be
    fitted and Spark's own error is raised.
    """
    params, scored, penalties = BASELINE_PARAMS["logistic"], [], []
    for name, added in sets.items():
        rows = table.select("split", "label", F.concat("features", F.array(*added).cast("array<double>")).alias("features"))
        model = (fitted or {}).get(name) or fit_family("logistic", params, rows.where("split = 'train'").select("features", "label"))
        weights = model.model.coefficients.toArray()
        penalties.append((name, float(weights @ weights) / (2 * params["C"])))
        scored.append(model.score(rows).select(F.lit(name).alias("feature_set"), "split", "label", "score", "prediction"))
    judged = materialize(reduce(DataFrame.union, scored))
    chance = F.when(F.col("label") == 1, F.col("score")).otherwise(1 - F.col("score"))
    losses = judged.groupBy("feature_set", "split").agg(F.sum(-F.log(F.greatest(chance, F.lit(FLOOR)))).alias("loss"))
    known = table.sparkSession.createDataFrame(penalties, "feature_set string, penalty double")
    return (
        classification_metrics(judged, "label", "prediction", by=["feature_set", "split"])
        .join(losses, ["feature_set", "split"])
        .join(known, "feature_set")
        .select(
            "feature_set", "split", "rows",
            F.when(F.col("split") == "train", F.col("loss") + F.col("penalty")).alias("objective"),
            (F.col("loss") / F.col("rows")).alias("log_loss"),
            "accuracy", "macro_precision", "macro_recall", "macro_f1",
        )
    )


def richer_feature_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well reviews are predicted from the model table alone, with the distance to the seller, and with the history at purchase too."""
    run = ReviewModels(spark, data_dir)
    distances = order_means(buyer_seller_distance(spark, data_dir), LOCATION)
    histories = order_means(history_at_purchase(spark, data_dir), HISTORY)
    rows = run.split().select("order_id", "features", "label", "split")
    table = materialize(rows.join(distances, "order_id", "left").join(histories, "order_id", "left"))
    sets = {"base": [], "location": LOCATION, "history": LOCATION + HISTORY}
    return compare_feature_sets(scale_by_training_rows(table, LOCATION + HISTORY), sets, {"base": run.baselines(["logistic"])[0]})
