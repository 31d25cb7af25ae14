"""Small column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Treat a floating NaN as missing, as the source's analysis tools do."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def any_present_flag(cols: Sequence[Column | str]) -> Column:
    """1 when any of ``cols`` is non-null (empty text counts as present), else 0."""
    present = None
    for c in cols:
        cond = _col(c).isNotNull()
        present = cond if present is None else (present | cond)
    return present.cast("int")


def threshold_label(c: Column | str, threshold: float = 4) -> Column:
    """1 when the value is at least ``threshold``; NULL and NaN give 0.

    Spark orders NaN above every number, so NaN is first read as missing.
    """
    value = nan_to_null(_col(c).cast("double"))
    return F.when(value >= F.lit(float(threshold)), 1).otherwise(0).cast("int")


def sorted_distinct_concat(c: Column | str, sep: str = ", ") -> Column:
    """Aggregate: the group's distinct non-null values, sorted as text, joined.

    Sorting is binary text order, so ``'10'`` comes before ``'9'``.  A group
    without values gives NULL.
    """
    values = F.array_sort(F.collect_set(_col(c).cast("string")))
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def ordered_concat(value: Column | str, order_by: Column | str, sep: str = " ") -> Column:
    """Aggregate: the group's non-null values ordered by ``order_by``, repeats kept, joined."""
    value, order_by = _col(value), _col(order_by)
    items = F.collect_list(F.when(value.isNotNull(), F.struct(order_by.alias("k"), value.alias("v"))))
    ordered = F.transform(F.array_sort(items), lambda e: e["v"])
    return F.when(F.size(ordered) > 0, F.array_join(ordered, sep))
