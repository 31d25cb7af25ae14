"""Table profiles and key audits, each computed in one pass per table.

Every profile aggregates all columns of a table in a single ``agg`` (one
scan, partial aggregation on the executors, one small result row) and then
unpivots that row; there is never a job per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, DecimalType

from orderlens.functions.columns import nan_to_null
from orderlens.operators.running import running_totals


def _is_float(dtype) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def _present(df: DataFrame, name: str) -> Column:
    """The column with NaN read as missing, so ``count`` skips both."""
    field = df.schema[name]
    c = F.col(f"`{name}`")
    return nan_to_null(c) if _is_float(field.dataType) else c


def _unpivot_row(agg_row: DataFrame, entries: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into rows: ``entries`` are structs over its columns."""
    return agg_row.select(F.inline(F.array(*entries)))


def schema_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: position, name, Spark type, non-null count, and table rows."""
    parts = []
    for table, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("__rows")] + [
            F.count(_present(df, f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)
        ]
        row = df.agg(*aggs)
        entries = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(i).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                F.col(f"__nn{i}").cast("long").alias("non_null"),
                F.col("__rows").cast("long").alias("rows"),
            )
            for i, f in enumerate(fields)
        ]
        parts.append(_unpivot_row(row, entries))
    return _union_all(parts)


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: missing values (NULL, and NaN in float columns)."""
    parts = []
    for table, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("__rows")] + [
            F.count(_present(df, f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)
        ]
        row = df.agg(*aggs)
        entries = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                (F.col("__rows") - F.col(f"__nn{i}")).cast("long").alias("missing"),
            )
            for i, f in enumerate(fields)
        ]
        parts.append(_unpivot_row(row, entries))
    return _union_all(parts)


def missing_summary(df: DataFrame) -> DataFrame:
    """Per column: missing values and their percentage of all rows (NULL if no rows)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count(_present(df, f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)
    ]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            (F.col("__rows") - F.col(f"__nn{i}")).cast("long").alias("missing"),
            F.try_divide(
                (F.col("__rows") - F.col(f"__nn{i}")) * F.lit(100.0), F.col("__rows")
            ).cast("double").alias("percent"),
        )
        for i, f in enumerate(fields)
    ]
    return _unpivot_row(row, entries)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def exact_quartiles(values: DataFrame, group: str, value: str) -> DataFrame:
    """``q1``, ``median`` and ``q3`` of each group, interpolated linearly between neighbouring values.

    Rows are counted per value and the counts added up along the sorted values,
    in ranges, so neither a frequent value nor a column of distinct values
    gathers in one task.  Missing values are left out; groups without others have no row.
    """
    counted = values.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("__rows"))
    ranked = running_totals(counted.withColumn("__upto", F.col("__rows")), group, [F.col(value)], ["__upto"])
    sizes = ranked.groupBy(group).agg(F.max("__upto").alias("__size"))

    def quartile(share: float) -> Column:
        # The place asked for lies between two ranks; each gives its value by how near it is.
        place = (F.col("__size") - 1) * F.lit(share)
        rank, beyond = F.floor(place), place - F.floor(place)
        holds = lambda r: (F.col("__upto") - F.col("__rows") <= r) & (r < F.col("__upto"))
        part = F.when(holds(rank), 1 - beyond).otherwise(0.0) + F.when(holds(rank + 1), beyond).otherwise(0.0)
        return F.sum(F.when(part > 0, part * F.col(value)))

    return ranked.join(sizes, group).groupBy(group).agg(
        quartile(0.25).alias("q1"), quartile(0.5).alias("median"), quartile(0.75).alias("q3")
    )


def describe_numeric(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
    approx: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column.

    NULL and NaN are left out; decimals are described as doubles.  Quartiles
    interpolate linearly between order statistics (:func:`exact_quartiles`),
    which sorts the distinct values; ``approx=True`` spares that
    (``percentile_approx``, whose answers are values of the column within
    ``1/accuracy`` of the exact rank).
    """
    number = lambda name: nan_to_null(F.col(f"`{name}`").cast("double"))
    quartiles = ["q1", "median", "q3"]
    parts, values = [], []
    for table, (df, cols) in tables.items():
        aggs, entries, each = [], [], []
        for i, name in enumerate(cols):
            x = number(name)
            stats = {"count": F.count(x), "mean": F.avg(x), "std": F.stddev_samp(x), "min": F.min(x), "max": F.max(x)}
            if approx:
                stats["quartiles"] = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
            aggs += [stat.alias(f"__{kind}{i}") for kind, stat in stats.items()]
            names = [F.lit(table).alias("table_name"), F.lit(name).alias("column_name")]
            entries.append(F.struct(*names, *[F.col(f"__{kind}{i}").alias(kind) for kind in stats]))
            each.append(F.struct(F.to_json(F.struct(*names)).alias("of"), x.alias("value")))
        parts.append(_unpivot_row(df.agg(*aggs), entries))
        values.append(df.select(F.inline(F.array(*each))))
    described = _union_all(parts)
    if approx:
        described = described.withColumns({q: F.col("quartiles")[i] for i, q in enumerate(quartiles)})
    else:
        found = exact_quartiles(_union_all(values), "of", "value")
        of = F.to_json(F.struct("table_name", "column_name"))
        described = described.withColumn("of", of).join(found, "of", "left")
    return described.select("table_name", "column_name", "count", "mean", "std", "min", *quartiles, "max")


def describe_categorical(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column (as text): non-null count, distinct values, most frequent value and its rows.

    Ties for the most frequent value go to the smallest in binary text order.
    The table is unpivoted to (column, value) and counted with partial
    aggregation, so a very frequent value never gathers in one task.
    """
    cols = list(cols or df.columns)
    stacked = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                    for c in cols
                ]
            )
        )
    )
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("count"),
        F.count("value").cast("long").alias("distinct"),
        F.min_by(
            F.col("value"),
            F.struct(F.col("value").isNull(), -F.col("n"), F.col("value")),
        ).alias("top"),
        F.max(F.when(F.col("value").isNotNull(), F.col("n"))).cast("long").alias("freq"),
    )


def duplicate_count(df: DataFrame, key_sets: Sequence[Sequence[str]], table: str | None = None) -> DataFrame:
    """Per key set: table rows and rows beyond the first of each key (NULLs equal)."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_distinct(F.struct(*[F.col(k) for k in keys])).alias(f"__d{i}")
        for i, keys in enumerate(key_sets)
    ]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            *([F.lit(table).alias("table_name")] if table is not None else []),
            F.lit(",".join(keys)).alias("key_columns"),
            F.col("__rows").cast("long").alias("rows"),
            (F.col("__rows") - F.col(f"__d{i}")).cast("long").alias("duplicates"),
        )
        for i, keys in enumerate(key_sets)
    ]
    return _unpivot_row(row, entries)


def distinct_audit(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: rows minus distinct values, NULL counting as one value."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs += [
            F.count_distinct(F.col(c)).alias(f"__d{i}"),
            F.max(F.col(c).isNull().cast("int")).alias(f"__z{i}"),
        ]
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col("__rows") - F.col(f"__d{i}") - F.coalesce(F.col(f"__z{i}"), F.lit(0))).cast("long").alias("duplicates"),
        )
        for i, c in enumerate(cols)
    ]
    return _unpivot_row(row, entries)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
