"""Mix the sources of a corpus to target weights along a training curriculum.

Every source has a weight that moves linearly from a start to an end value
over the run.  The integral of that schedule is the source's share of the
training words; inverting the cumulative demand tells when each word of the
source is due.  A document is placed where its first word is due, once for
each pass over its source, and the mix is the corpus range-sorted by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import bring_back, count_words, read_corpus, set_aside, with_running_total
from orderlens.session import materialize


def source_targets(sizes: DataFrame, max_passes: int) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source_size``, ``start_weight`` and
    ``end_weight``.  The targets share the words of all sources by the mean
    weight.  None exceeds ``max_passes`` times its source; what is above is
    shared by weight among the others.  With the sources ordered by how soon
    they fill up, the words a unit of weight receives is the largest quotient
    of the words and the weight left at any source.
    """
    weight = (F.col("start_weight") + F.col("end_weight")) / 2
    catalogue = sizes.withColumn("__weight", weight).withColumn("__cap", F.col("source_size") * F.lit(max_passes))
    everything = Window.partitionBy(F.lit(0))
    filling = everything.orderBy(F.expr("try_divide(__cap, __weight)").asc_nulls_last(), "__source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("__cap").over(before), F.lit(0))
    return (
        catalogue.withColumn("__left", left.cast("double"))
        .withColumn("__open", F.sum("__weight").over(after))
        .withColumn("__level", F.max(F.expr("try_divide(__left, __open)")).over(everything))
        .withColumn("target", F.least(F.col("__cap").cast("double"), F.coalesce(F.col("__level") * F.col("__weight"), F.lit(0.0))))
        .drop("__weight", "__cap", "__left", "__open", "__level")
    )


def due_time(share: Column, start: Column, end: Column) -> Column:
    """When the schedule has asked for ``share`` of the source's words (0 to 1)."""
    root = start + F.sqrt(start * start + (end * end - start * start) * share)
    return F.when(root > 0, share * (start + end) / root).otherwise(F.lit(0.0))


def plan_mix(docs: DataFrame, schedule: DataFrame, max_passes: int = 3, seed: int = 42) -> DataFrame:
    """Each document with its place in the mix.

    ``docs`` needs ``doc_id``, ``source`` and ``size``; ``schedule`` has one row
    per source (null is a source too) with ``start_weight`` and ``end_weight``.
    Adds ``source_size``, ``target`` and ``positions``: one time from 0 to 1 for
    each pass that takes the document, empty if none does.  Whole documents are
    taken: a pass takes one if the target reaches beyond its middle, so a source
    misses its target by half a document at most.  Documents without words and
    sources without a schedule are not taken.  Within a source the order is a
    seeded hash of ``doc_id``; rows that agree in id and size are alike.
    """
    key = F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col("source")))
    keyed = docs.withColumn("__source", key).withColumn("__order", F.xxhash64(F.col("doc_id"), F.lit(seed)))
    sizes = keyed.groupBy("__source").agg(F.sum("size").alias("source_size"))
    weights = schedule.select(key.alias("__source"), "start_weight", "end_weight")
    targets = source_targets(
        sizes.join(weights, "__source", "left").fillna(0.0, ["start_weight", "end_weight"]), max_passes
    )
    placed = with_running_total(keyed, "__source", ["__order", "doc_id", "size"], F.col("size"), "__start")
    first_word = lambda n: F.col("__start") + n * F.col("source_size")
    passes = F.filter(
        F.sequence(F.lit(0), F.lit(max_passes - 1)),
        lambda n: (F.col("size") > 0) & (first_word(n) + F.col("size") / 2 < F.col("target")),
    )
    due = lambda n: due_time(first_word(n) / F.col("target"), F.col("start_weight"), F.col("end_weight"))
    return (
        placed.join(targets, "__source")
        .withColumn("positions", F.transform(passes, due))
        .drop("__source", "__order", "__start", "start_weight", "end_weight")
    )


def mix(docs: DataFrame, schedule: DataFrame, max_passes: int = 3, seed: int = 42) -> DataFrame:
    """The training order: a row for each pass over each document taken, sorted by ``position``."""
    planned = plan_mix(docs, schedule, max_passes, seed)
    return planned.withColumn("position", F.explode("positions")).drop("positions").orderBy("position", "doc_id")


def cyclic_schedule(docs: DataFrame) -> DataFrame:
    """Mean weights 1, 2, 3, 1, ... for the sources in code-point order, null last.

    Sources of weight 2 fade out over the run and those of weight 3 build up.
    """
    turn = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) % 3
    return docs.select("source").distinct().select(
        "source",
        F.when(turn == 1, 1.0).when(turn == 2, 3.0).otherwise(2.0).alias("start_weight"),
        F.when(turn == 1, 1.0).when(turn == 2, 1.0).otherwise(4.0).alias("end_weight"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix takes, in training order.

    Documents that are not taken come last, with 0 words.
    """
    docs = materialize(
        read_corpus(spark, data_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    )
    return (
        plan_mix(docs, cyclic_schedule(docs))
        .withColumn("position", F.get("positions", F.lit(0)))
        .orderBy(F.col("position").asc_nulls_last(), "doc_id")
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"), "position")
    )


def mixed_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in training order, repeated as often as the mix takes them."""
    sized = materialize(set_aside(docs, "doc_id", "source", "text").withColumn("size", count_words(F.col("text"))))
    return bring_back(mix(sized, cyclic_schedule(sized)), docs.columns)
