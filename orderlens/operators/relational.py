"""Projections, filters, latest-row selection, top-k and group flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.skew import frequent_keys, lookup_join


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop ``cols``; unlike ``DataFrame.drop`` an unknown name is an error."""
    unknown = sorted(set(cols) - set(df.columns))
    if unknown:
        raise ValueError(f"cannot drop unknown columns {unknown}")
    return df.drop(*dict.fromkeys(cols))


def drop_incomplete(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Keep rows where every column of ``subset`` is present (NaN counts as missing)."""
    cond = None
    types = dict(df.dtypes)
    for c in subset:
        present = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            present = present & ~F.isnan(F.col(c))
        cond = present if cond is None else cond & present
    return df.where(cond) if cond is not None else df


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tie_break: Sequence[Column],
    nulls_latest: bool = True,
) -> DataFrame:
    """One row per ``keys``: the one with the latest ``ts``, then the first by ``tie_break``.

    A missing ``ts`` counts as the latest when ``nulls_latest``.  The filter on
    ``row_number() = 1`` becomes a ``WindowGroupLimit`` that trims each key to
    one row before the shuffle; no global sort is involved.
    """
    order = F.col(ts).desc_nulls_first() if nulls_latest else F.col(ts).desc_nulls_last()
    w = Window.partitionBy(*keys).orderBy(order, *tie_break)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def group_rows(
    df: DataFrame,
    key: str,
    out: str,
    counted: str | None = None,
    hot_share: float = 0.001,
) -> DataFrame:
    """Add ``out``: the size of the row's ``key`` group (NULL for a NULL key).

    The size is the number of rows, or with ``counted`` the number of
    distinct non-null values of that column.  Sizes are counted with partial
    aggregation and return through ``lookup_join``: a key holding a large
    share of the table (a reseller) is spread over all tasks instead of
    forming one window partition.
    """
    size = F.count_distinct(F.col(counted)) if counted else F.count(F.lit(1))
    sizes = df.where(F.col(key).isNotNull()).groupBy(key).agg(size.cast("long").alias(out))
    total = df.agg(F.count(F.lit(1)).alias("__rows"))
    hot = (
        sizes.crossJoin(F.broadcast(total))
        .where(F.col(out) >= F.col("__rows") * F.lit(hot_share))
        .select(key)
    )
    return lookup_join(df, sizes, key, "left", hot_keys=hot)


def group_count_flag(
    df: DataFrame,
    key: str,
    out: str,
    min_count: int = 2,
    counted: str | None = None,
    hot_share: float = 0.001,
) -> DataFrame:
    """Add ``out`` = 1 on rows whose ``key`` group has at least ``min_count`` members, else 0.

    Group size as in ``group_rows``; a NULL key gives 0.
    """
    sized = group_rows(df, key, "__group_size", counted=counted, hot_share=hot_share)
    flag = F.coalesce((F.col("__group_size") >= min_count).cast("int"), F.lit(0))
    return sized.withColumn(out, flag).drop("__group_size")


def group_max(df: DataFrame, key: str, col: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``col`` of the row's ``key`` group (NULL for a NULL key).

    As in ``group_rows``, a key that holds a large share of the table is spread over all tasks.
    """
    largest = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(col).alias(out))
    return lookup_join(df, largest, key, "left", hot_keys=frequent_keys(df.select(key), key))


def sort_rows(df: DataFrame, by: Sequence[str], ascending: bool = True) -> DataFrame:
    """Rows in the order of ``by``; missing values come last either way."""
    return df.orderBy(*[F.col(c).asc_nulls_last() if ascending else F.col(c).desc_nulls_last() for c in by])


def top_groups(
    df: DataFrame,
    key: str,
    measure: str,
    k: int = 10,
    rank_col: str | None = "rank",
) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``key`` ascending.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by a
    merge of ``k`` rows per partition; the rank is numbered on those rows only.
    """
    top = df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_first()).limit(k)
    if rank_col is None:
        return top
    w = Window.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_first())
    return top.withColumn(rank_col, F.row_number().over(w))


def preview(df: DataFrame, order_by: Sequence[Column], n: int = 5, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows under a total order, numbered from 1."""
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def translate_column(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    value: str,
) -> DataFrame:
    """Replace ``key`` by its translation ``value``; rows without one are dropped.

    Matching is exact text.  ``lookup`` must be unique on ``key``.
    """
    renamed = lookup.select(F.col(key).alias("__tkey"), F.col(value).alias("__tval"))
    joined = df.join(renamed, df[key] == renamed["__tkey"], "inner")
    return joined.select(
        *[F.col("__tval").alias(key) if c == key else F.col(c) for c in df.columns]
    )


__all__ = [
    "drop_columns",
    "drop_incomplete",
    "keep_latest",
    "group_rows",
    "group_count_flag",
    "group_max",
    "sort_rows",
    "top_groups",
    "preview",
    "translate_column",
    "frequent_keys",
    "lookup_join",
]
