"""Value counts and equal-width histograms, computed as small DataFrames.

Binning follows the usual histogram rule: ``bins`` equal-width bins over
``[lo, hi]``, half-open except the last, which also holds ``hi``; a constant
column is given the range ``value +- 0.5``.  The bin index computed from the
value is checked against the bin's own reported edges and moved by one where
rounding put it on the wrong side, so every counted value lies inside the
edges of its bin.  The range is a one-row aggregate joined back as a
broadcast; the shuffle that produced the values is reused by both branches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import nan_to_null


def value_counts(df: DataFrame, col: str, column_name: str | None = None) -> DataFrame:
    """Rows and share of non-null rows per non-null value of ``col``."""
    values = df.select(F.col(col).alias("value")).where(F.col("value").isNotNull())
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    total = values.agg(F.count(F.lit(1)).alias("__total"))
    out = counts.crossJoin(F.broadcast(total)).select(
        *([F.lit(column_name).alias("column_name")] if column_name else []),
        F.col("value"),
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") / F.col("__total")).cast("double").alias("share"),
    )
    return out


def _bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    width = (hi - lo) / F.lit(float(bins))
    raw = F.floor((x - lo) * (F.lit(float(bins)) / (hi - lo)))
    idx = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    lower = lo + idx * width
    upper = F.when(idx == bins - 1, hi).otherwise(lo + (idx + 1) * width)
    return (
        F.when(x < lower, idx - 1)
        .when((x >= upper) & (idx < bins - 1), idx + 1)
        .otherwise(idx)
        .cast("int")
    )


def _range_row(values: DataFrame, lo: float | None, hi: float | None) -> DataFrame:
    """One row with the histogram range: fixed, or observed and widened if constant."""
    if lo is not None and hi is not None:
        return values.sparkSession.range(1).select(
            F.lit(float(lo)).alias("__lo"), F.lit(float(hi)).alias("__hi")
        )
    mm = values.agg(F.min("x").alias("__min"), F.max("x").alias("__max"))
    same = F.col("__min") == F.col("__max")
    return mm.select(
        F.when(same, F.col("__min") - 0.5).otherwise(F.col("__min")).alias("__lo"),
        F.when(same, F.col("__max") + 0.5).otherwise(F.col("__max")).alias("__hi"),
    )


def histogram(
    df: DataFrame,
    col: str,
    bins: int,
    lo: float | None = None,
    hi: float | None = None,
    count_name: str = "orders",
) -> DataFrame:
    """Equal-width histogram of ``col``: one row per bin, empty bins with 0.

    With ``lo`` and ``hi`` the range is fixed and values outside it are left
    out (``hi`` itself falls in the last bin); otherwise it is the observed
    range.  NULL and NaN are ignored.  Without values there are no rows.
    """
    spark: SparkSession = df.sparkSession
    values = df.select(nan_to_null(F.col(col).cast("double")).alias("x")).where(F.col("x").isNotNull())
    if lo is not None and hi is not None:
        values = values.where((F.col("x") >= float(lo)) & (F.col("x") <= float(hi)))
    rng = _range_row(values, lo, hi)
    counts = (
        values.crossJoin(F.broadcast(rng))
        .select(_bin_index(F.col("x"), F.col("__lo"), F.col("__hi"), bins).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    if lo is None or hi is None:
        # An observed range exists only when there are values.
        grid = grid.where(F.col("__lo").isNotNull())
    width = (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        F.col("bin"),
        (F.col("__lo") + F.col("bin") * width).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("__hi"))
        .otherwise(F.col("__lo") + (F.col("bin") + 1) * width)
        .alias("upper"),
        F.coalesce(F.col("__n"), F.lit(0)).cast("long").alias(count_name),
    )


def joint_distribution(
    df: DataFrame,
    x: str,
    y: str,
    x_bins: int,
    y_bins: int,
    count_name: str = "orders",
) -> DataFrame:
    """Counts on an equal-width grid over the observed ranges; empty cells left out.

    Rows missing either coordinate are ignored.
    """
    pts = df.select(
        nan_to_null(F.col(x).cast("double")).alias("x"),
        nan_to_null(F.col(y).cast("double")).alias("y"),
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    mm = pts.agg(
        F.min("x").alias("__xmin"), F.max("x").alias("__xmax"),
        F.min("y").alias("__ymin"), F.max("y").alias("__ymax"),
    )

    def widen(lo: str, hi: str) -> tuple[Column, Column]:
        same = F.col(lo) == F.col(hi)
        return (
            F.when(same, F.col(lo) - 0.5).otherwise(F.col(lo)),
            F.when(same, F.col(hi) + 0.5).otherwise(F.col(hi)),
        )

    xlo, xhi = widen("__xmin", "__xmax")
    ylo, yhi = widen("__ymin", "__ymax")
    rng = mm.select(xlo.alias("__xlo"), xhi.alias("__xhi"), ylo.alias("__ylo"), yhi.alias("__yhi"))
    return (
        pts.crossJoin(F.broadcast(rng))
        .select(
            _bin_index(F.col("x"), F.col("__xlo"), F.col("__xhi"), x_bins).alias("x_bin"),
            _bin_index(F.col("y"), F.col("__ylo"), F.col("__yhi"), y_bins).alias("y_bin"),
        )
        .groupBy("x_bin", "y_bin")
        .agg(F.count(F.lit(1)).cast("long").alias(count_name))
    )
