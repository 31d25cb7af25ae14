"""Classification metrics over any table of labels and predictions.

The rows are first reduced to confusion counts per group and (label,
prediction) pair - one partial aggregation over the data - and everything
after that works on those few counts.  Macro metrics follow the usual
definition: classes are those occurring as a label or a prediction, each
class's precision, recall and F1 count 0/0 as 0, and the macro values are
unweighted means over the classes (macro F1 is the mean of the per-class
F1, not the F1 of the means).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per group and (actual, predicted) pair that occurs."""
    return df.groupBy(*by, F.col(label).alias("actual"), F.col(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )


def confusion_matrix(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    classes: Sequence[int] = (0, 1),
) -> DataFrame:
    """Rows per group and (actual, predicted) pair over the class grid, zero-filled."""
    counts = confusion_counts(df, label, prediction, by)
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    if by:
        groups = counts.select(*by).distinct()
        grid = groups.crossJoin(F.broadcast(grid))
    keys = [*by, "actual", "predicted"]
    return grid.join(counts, keys, "left").select(
        *by,
        F.col("actual").cast("int"),
        F.col("predicted").cast("int"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def classification_metrics(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: rows, accuracy, macro precision, macro recall and macro F1.

    Each counted pair is split into its actual and its predicted class, so the
    rows are read once and every later step works on the few counts.
    """
    counts = confusion_counts(df, label, prediction, by)
    none, rows = F.lit(0).cast("long"), F.col("rows")
    hits = F.when(F.col("actual") == F.col("predicted"), rows).otherwise(none)
    side = lambda cls, tp, actual, predicted: F.struct(
        F.col(cls).alias("cls"), tp.alias("tp"), actual.alias("actual_rows"), predicted.alias("predicted_rows")
    )
    sides = counts.select(*by, F.inline(F.array(side("actual", hits, rows, none), side("predicted", none, none, rows))))
    per_class = sides.groupBy(*by, "cls").agg(*[F.sum(c).alias(c) for c in ("tp", "actual_rows", "predicted_rows")])
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    tp = F.col("tp").cast("double")
    scored = per_class.withColumns({"p": share(tp, F.col("predicted_rows")), "r": share(tp, F.col("actual_rows"))})
    return scored.groupBy(*by).agg(
        F.sum("actual_rows").cast("long").alias("rows"),
        F.try_divide(F.sum("tp").cast("double"), F.sum("actual_rows")).alias("accuracy"),
        F.avg("p").alias("macro_precision"),
        F.avg("r").alias("macro_recall"),
        F.avg(share(2 * F.col("p") * F.col("r"), F.col("p") + F.col("r"))).alias("macro_f1"),
    )


def accuracy(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: rows and the share of correct predictions (NULL without rows)."""
    correct = (F.col(label) == F.col(prediction)).cast("int")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.try_divide(F.sum(correct).cast("double"), F.count(F.lit(1))).alias("accuracy"),
    )
