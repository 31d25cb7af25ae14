"""Feature encoders: 0/1 indicators, category frequency, min-max scaling, packing.

Each encoder learns from a DataFrame (``fit`` data) and applies to another
(``df``, by default the same rows), so a user can learn on training rows only.
What is learned is a one-row aggregate, joined back as a broadcast: the
plan stays lazy and nothing passes through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import nan_to_null
from orderlens.operators.skew import lookup_join


def indicator_map(
    df: DataFrame,
    columns: Mapping[str, str],
    out: str = "indicators",
    fit: DataFrame | None = None,
    drop_first: bool = True,
) -> DataFrame:
    """Add ``out``: MAP<STRING,INT> of ``<prefix>_<level>`` to 0/1 indicators.

    ``columns`` maps a prefix to a column.  Levels are the distinct non-null
    values of the column in ``fit`` (exact text), sorted; the smallest is
    left out when ``drop_first``.  Every row carries every key; a NULL or an
    unseen value gives zeros.
    """
    fit = df if fit is None else fit
    prefixes = list(columns)
    level_cols = []
    for i, prefix in enumerate(prefixes):
        lv = F.array_sort(F.collect_set(F.col(columns[prefix]).cast("string")))
        if drop_first:
            lv = F.slice(lv, F.lit(2), F.greatest(F.size(lv), F.lit(1)))
        level_cols.append(lv.alias(f"__lv{i}"))
    levels = fit.agg(*level_cols)
    joined = df.crossJoin(F.broadcast(levels))
    keys, vals = [], []
    for i, prefix in enumerate(prefixes):
        value = F.col(columns[prefix]).cast("string")
        keys.append(F.transform(F.col(f"__lv{i}"), _key_namer(prefix)))
        vals.append(F.transform(F.col(f"__lv{i}"), _indicator(value)))
    mapped = F.map_from_arrays(F.concat(*keys), F.concat(*vals))
    return joined.withColumn(out, mapped).drop(*[f"__lv{i}" for i in range(len(prefixes))])


def _key_namer(prefix: str):
    return lambda level: F.concat(F.lit(f"{prefix}_"), level)


def _indicator(value: Column):
    return lambda level: F.coalesce((value == level).cast("int"), F.lit(0))


def frequency_encode(
    df: DataFrame,
    col: str,
    out: str,
    fit: DataFrame | None = None,
    hot_share: float = 0.001,
) -> DataFrame:
    """Add ``out``: the share of ``fit``'s non-null ``col`` values equal to this row's.

    NULL and unseen values give NULL.  Shares are counted with partial
    aggregation and joined back with ``lookup_join``, so a dominant category
    does not gather in one task.
    """
    fit = df if fit is None else fit
    values = fit.select(F.col(col).alias("__v")).where(F.col("__v").isNotNull())
    counts = values.groupBy("__v").agg(F.count(F.lit(1)).alias("__n"))
    total = values.agg(F.count(F.lit(1)).alias("__total"))
    shares = counts.crossJoin(F.broadcast(total)).select(
        F.col("__v").alias(col),
        (F.col("__n") / F.col("__total")).cast("double").alias(out),
        (F.col("__n") >= F.col("__total") * F.lit(hot_share)).alias("__hot"),
    )
    hot = shares.where("__hot").select(col)
    return lookup_join(df, shares.drop("__hot"), col, "left", hot_keys=hot)


def min_max_scale(df: DataFrame, cols: Sequence[str], fit: DataFrame | None = None) -> DataFrame:
    """Rescale each column to ``(x - min) / (max - min)`` over ``fit``'s non-null values.

    NaN counts as NULL; a column without values or with ``max = min`` gives
    NULL throughout.  Columns come out as DOUBLE under their own names.
    """
    fit = df if fit is None else fit
    aggs = []
    for i, c in enumerate(cols):
        x = nan_to_null(F.col(c).cast("double"))
        aggs += [F.min(x).alias(f"__min{i}"), F.max(x).alias(f"__max{i}")]
    stats = fit.agg(*aggs)
    joined = df.crossJoin(F.broadcast(stats))
    scaled = {}
    for i, c in enumerate(cols):
        x = nan_to_null(F.col(c).cast("double"))
        scaled[c] = F.try_divide(x - F.col(f"__min{i}"), F.col(f"__max{i}") - F.col(f"__min{i}")).cast("double")
    out = joined.withColumns(scaled)
    return out.drop(*[f"__min{i}" for i in range(len(cols))], *[f"__max{i}" for i in range(len(cols))])


def map_values_by_key(m: Column) -> Column:
    """The values of a MAP<STRING,numeric> as DOUBLEs, in ascending key order."""
    return F.transform(F.array_sort(F.map_entries(m)), lambda e: e["value"].cast("double"))


def pack_features(columns: Sequence[str], map_column: str | None = None) -> Column:
    """ARRAY<DOUBLE> of ``columns`` then the map's values by key; NULL becomes 0.0."""
    head = F.array(*[F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(0.0)) for c in columns])
    if map_column is None:
        return head
    tail = F.transform(map_values_by_key(F.col(map_column)), lambda v: F.coalesce(v, F.lit(0.0)))
    return F.concat(head, tail)
