"""Reproducible splits decided by a seed and the row key alone.

Every row gets a hash of ``seed:key``, so the outcome never depends on how
the data is partitioned or ordered.  The exact stratified split gives each
class ``floor(share * n_c)`` test rows plus one more for the classes with the
largest fractional parts, until the test set has ``ceil(share * n)`` rows;
within a class the rows with the smallest hashes go to test.

Ranking a class by hash must not put the whole class into one task (a
class can hold most of the rows).  Rows are therefore bucketed by a hash
prefix: per (class, bucket) counts give each bucket its offset in the
class, and a row's rank is that offset plus its position inside its own
bucket - a window over (class, bucket), which spreads evenly.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_hash(key: str, seed: int, salt: str = "") -> Column:
    """Hex md5 of ``seed[:salt]:key``; stable across engines and partitionings."""
    prefix = f"{seed}:{salt}:" if salt else f"{seed}:"
    return F.md5(F.concat(F.lit(prefix), F.col(key).cast("string")))


def uniform_from_hash(h: Column) -> Column:
    """A number in [0, 1) from the first 13 hex digits of a hash."""
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / F.lit(float(16**13))


def _prefix_digits(n: int, rows_per_bucket: int = 10_000) -> int:
    if n <= rows_per_bucket:
        return 1
    return max(1, min(8, math.ceil(math.log(n / rows_per_bucket, 16))))


def rank_within_class(df: DataFrame, label: str, key: str, seed: int, salt: str, total_rows: int) -> DataFrame:
    """Add ``__rank`` (1-based): position of the row in its class by ``(hash, key)``."""
    digits = _prefix_digits(total_rows)
    h = row_hash(key, seed, salt)
    hashed = df.withColumn("__h", h).withColumn("__bucket", F.conv(F.substring("__h", 1, digits), 16, 10).cast("long"))
    counts = hashed.groupBy(label, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(label).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    within = Window.partitionBy(label, "__bucket").orderBy("__h", key)
    return (
        hashed.join(offsets, [label, "__bucket"], "inner")
        .withColumn("__rank", F.col("__offset") + F.row_number().over(within))
        .drop("__h", "__bucket", "__offset")
    )


def stratified_quotas(df: DataFrame, label: str, share: float) -> DataFrame:
    """Test rows per class (``__quota``): floors, then largest remainders until ``ceil(share * n)``.

    The remainders of the classes are ranked in one window; it sees one row per class.
    """
    part = Fraction(share).limit_denominator(1_000_000)
    sizes = df.groupBy(label).agg((F.count(F.lit(1)) * part.numerator).alias("__parts"))
    shares = sizes.selectExpr(f"`{label}`", "__parts", f"__parts div {part.denominator} AS __floor", f"__parts % {part.denominator} AS __rest")
    classes = Window.partitionBy(F.lit(0))
    missing = F.ceil(F.sum("__rest").over(classes) / part.denominator)
    place = F.row_number().over(classes.orderBy(F.desc("__rest"), F.col(label).cast("string")))
    return shares.select(label, (F.col("__floor") + (place <= missing).cast("long")).alias("__quota"))


def stratified_split(
    df: DataFrame,
    label: str,
    key: str,
    test_share: float = 0.2,
    seed: int = 2024,
    out: str = "split",
) -> DataFrame:
    """Add ``out`` = 'test' or 'train' with exact per-class test quotas (see module notes)."""
    ranked = rank_within_class(df, label, key, seed, "", df.count())
    return (
        ranked.join(stratified_quotas(df, label, test_share), label, "left")
        .withColumn(out, F.when(F.col("__rank") <= F.col("__quota"), "test").otherwise("train"))
        .drop("__rank", "__quota")
    )


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 3, seed: int = 2024, out: str = "fold") -> DataFrame:
    """Add ``out`` in 0..k-1; within each class fold sizes differ by at most one."""
    ranked = rank_within_class(df, label, key, seed, "fold", df.count())
    return ranked.withColumn(out, F.pmod(F.col("__rank") - 1, F.lit(k)).cast("int")).drop("__rank")


def sampled_split(df: DataFrame, key: str, test_share: float = 0.2, seed: int = 2024, out: str = "split") -> DataFrame:
    """Add ``out``: each row is 'test' with probability ``test_share``, decided by seed and key."""
    u = uniform_from_hash(row_hash(key, seed))
    return df.withColumn(out, F.when(u < F.lit(test_share), "test").otherwise("train"))
