"""Joins that stay balanced when one key holds a large share of the rows.

Marketplace data is skewed: one seller carries about a tenth of all order
lines, a few products are far more popular than the rest, and one reseller
places many orders.  A plain shuffle join sends every row of such a key to a
single task.  ``lookup_join`` avoids that without reading the input twice:

1. The caller names the hot keys (``frequent_keys`` finds them).  A key can
   only be hot if it holds at least ``share`` of the rows, so there are at
   most ``1 / share`` of them and their lookup rows form a broadcast of
   proven size.
2. Rows with a hot key take their lookup values from that broadcast.
3. All rows then go through one shuffle join on ``(key, salt)``.  Cold rows
   carry salt 0 and match the lookup as usual; hot rows carry a salt derived
   from their own content, spread evenly over all tasks and match nothing.

The result equals ``df.join(lookup, key, how)`` for a lookup that is unique
on ``key``; which keys are called hot only changes the plan, never the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

_SALT_BUCKETS = 1024


def frequent_keys(df: DataFrame, key: str, share: float = 0.001) -> DataFrame:
    """Distinct non-null values of ``key`` holding at least ``share`` of ``df``'s rows.

    At most ``1 / share`` keys qualify, which bounds the result.  Counting
    uses partial aggregation, so a hot key never gathers in one task.
    """
    if not 0 < share <= 1:
        raise ValueError("share must lie in (0, 1]")
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("__n") >= F.col("__total") * F.lit(share))
        .select(key)
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    hot_keys: DataFrame | None = None,
    salt_columns: Sequence[str] | None = None,
) -> DataFrame:
    """``df.join(lookup, key, how)`` for a ``lookup`` unique on ``key``, skew-safe.

    ``how`` is ``'left'`` or ``'inner'``.  ``hot_keys`` is a bounded DataFrame
    with one column ``key`` (see ``frequent_keys``); without it this is a
    plain join.  ``salt_columns`` feed the hash that spreads hot rows; by
    default every column of ``df`` that can be hashed (maps cannot).
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports 'left' and 'inner'")
    if hot_keys is None:
        return df.join(lookup, key, how)
    values = [c for c in lookup.columns if c != key]
    clash = [c for c in values if c in df.columns]
    if clash:
        raise ValueError(f"lookup columns {clash} already exist in the input")

    hot_lookup = lookup.join(hot_keys.select(key).distinct(), key, "left_semi")
    hot_side = hot_lookup.select(
        F.col(key),
        F.lit(True).alias("__hot"),
        *[F.col(c).alias(f"__hot_{c}") for c in values],
    )
    tagged = df.join(F.broadcast(hot_side), key, "left")

    if salt_columns is None:
        salt_columns = [f.name for f in df.schema.fields if not isinstance(f.dataType, MapType)]
    salt_src = [F.col(f"`{c}`") for c in salt_columns]
    salt = F.when(
        F.col("__hot").isNull(), F.lit(0)
    ).otherwise(F.lit(1) + F.pmod(F.xxhash64(*salt_src), F.lit(_SALT_BUCKETS))).cast("int")
    tagged = tagged.withColumn("__salt", salt)

    cold_side = lookup.select(
        F.col(key).alias("__cold_key"),
        F.lit(0).alias("__cold_salt"),
        F.lit(True).alias("__cold"),
        *[F.col(c).alias(f"__cold_{c}") for c in values],
    )
    joined = tagged.join(
        cold_side,
        (tagged[key] == cold_side["__cold_key"]) & (tagged["__salt"] == cold_side["__cold_salt"]),
        "left",
    )
    if how == "inner":
        joined = joined.where(F.col("__hot").isNotNull() | F.col("__cold").isNotNull())
    out = [F.col(c) for c in df.columns] + [
        F.when(F.col("__hot").isNotNull(), F.col(f"__hot_{c}")).otherwise(F.col(f"__cold_{c}")).alias(c)
        for c in values
    ]
    return joined.select(*out)
