"""Running totals over a sorted table, with no group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import materialize


def running_totals(df: DataFrame, group: str, order: Sequence[Column], amounts: Sequence[str]) -> DataFrame:
    """Replace each of ``amounts`` by its total over the group's rows up to this one, ties included.

    The rows are cut into sorted ranges that are written once.  Every range is
    summed by itself, and the totals of the ranges before it are added, so a
    group that holds most of the rows is spread over many tasks.  Missing amounts count as 0; rows without a group are
    left out.
    """
    known = df.where(F.col(group).isNotNull()).withColumns({a: F.coalesce(a, F.lit(0)) for a in amounts})
    cut = materialize(known.repartitionByRange(F.col(group), *order).withColumn("__range", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(group, "__range").orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = cut.groupBy(group, "__range").agg(*[F.sum(a).alias(f"__{a}") for a in amounts])
    starts = totals.select(group, "__range", *[F.coalesce(F.sum(f"__{a}").over(before), F.lit(0)).alias(f"__{a}") for a in amounts])
    summed = cut.withColumns({a: F.sum(a).over(within) for a in amounts}).join(starts, [group, "__range"])
    return summed.select(*[(F.col(a) + F.col(f"__{a}")).alias(a) if a in amounts else F.col(a) for a in df.columns])
