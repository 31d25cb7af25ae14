"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: ASCII white space: the characters that separate words.
BLANKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    Catalyst may inline a column that a lambda refers to, which would compute
    it again for every array element; a lambda variable is always bound once.
    """
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def split_words(text: Column) -> Column:
    """The words of a text, in order; none for null, empty or blank text."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+")
    )


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def with_running_total(
    df: DataFrame, group: str, order: list[str], value: Column, name: str, slice_bits: int = 10
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    ``order[0]`` must be a 64-bit hash; the others break ties.  Rows are cut
    into ``2 ** slice_bits`` ranges of that hash, each summed by its own task, and the
    totals of the earlier ranges are added, so that a group of any size is
    spread over many tasks.  ``group`` must not hold nulls.
    """
    cut = df.withColumn("__slice", F.shiftright(order[0], 64 - slice_bits).cast("int")).withColumn("__value", value)
    earlier = Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        cut.groupBy(group, "__slice")
        .agg(F.sum("__value").alias("__total"))
        .select(group, "__slice", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__base"))
    )
    within = Window.partitionBy(group, "__slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.join(totals, [group, "__slice"])
        .withColumn(name, F.col("__base") + F.coalesce(F.sum("__value").over(within), F.lit(0)))
        .drop("__slice", "__value", "__base")
    )


def with_places(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: where each row stands in the order in which the table was written.

    A sorted table is written as numbered files, but Spark reads these in the
    order of their lengths.  The places run from 0 without gaps over the files
    of a Parquet table; of a table that is not read from files, they only rise.
    """
    try:
        file = df.metadataColumn("_metadata")
    except AnalysisException:
        return df.withColumn(name, F.monotonically_increasing_id())
    found = df.withColumns({"__file": file["file_path"], name: file["row_index"]})
    earlier = Window.partitionBy(F.lit(0)).orderBy(F.length("__file"), "__file").rowsBetween(Window.unboundedPreceding, -1)
    files = found.groupBy("__file").agg((F.max(name) + 1).alias("__rows"))
    starts = files.select("__file", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__start"))
    return found.join(F.broadcast(starts), "__file").withColumn(name, F.col("__start") + F.col(name)).drop("__file", "__start")


def set_aside(docs: DataFrame, *needed: str) -> DataFrame:
    """``docs`` with only the ``needed`` columns in the open and the others in a struct, so that no name clashes."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in needed]
    return docs.select(*needed, F.struct(*others, F.lit(0).alias("__")).alias("__rest"))


def bring_back(df: DataFrame, columns: list[str]) -> DataFrame:
    """The original ``columns`` of a table that went through :func:`set_aside`."""
    aside = df.schema["__rest"].dataType.names
    return df.select(*[F.col(f"__rest.`{c}`").alias(c) if c in aside else F.col(c) for c in columns])
