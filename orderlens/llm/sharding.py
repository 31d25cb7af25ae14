"""Shuffle a corpus uniformly into shards whose row counts differ by one at most.

A uniform shuffle sends a random number of rows from each partition to each
shard.  These numbers follow the multivariate hypergeometric distribution, so
they can be drawn first, from the row counts alone.  Each partition is then
permuted by itself and dealt out by its row of the matrix, and each shard is
permuted again.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import read_corpus, with_running_total

#: Partitions that are permuted and dealt out, each by its own row of the matrix.
PARTITIONS = 1024


def draw_hypergeometric(good: int, bad: int, drawn: int, chance: float) -> int:
    """How many of ``drawn`` balls are good, at quantile ``chance``; for counts of any size.

    Only the outcomes within twelve standard deviations of the mean are weighed.
    """
    share = good / max(good + bad, 1)
    reach = 12 * math.sqrt(drawn * share * (1 - share)) + 12
    low = max(0, drawn - bad, math.floor(drawn * share - reach))
    high = min(drawn, good, math.ceil(drawn * share + reach))
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (drawn - k)) - np.log((k + 1) * (bad - drawn + k + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    total = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(total, chance * total[-1]))


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Random row counts from each partition (row) to each shard (column).

    Row sums are ``rows``; column sums are equal up to one.
    """
    total = sum(rows)
    room = np.array([total // shards + (s < total % shards) for s in range(shards)], dtype=np.int64)
    chances = np.random.default_rng(seed).random((len(rows), shards))
    matrix = np.zeros((len(rows), shards), dtype=np.int64)
    for i, needed in enumerate(rows):
        left = int(room.sum())
        for s in range(shards):
            left -= int(room[s])
            matrix[i, s] = draw_hypergeometric(int(room[s]), left, needed, chances[i, s])
            needed -= int(matrix[i, s])
        room -= matrix[i]
    return matrix


def shard_rows(df: DataFrame, key: list[str], shards: int, seed: int = 42) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, no gaps).

    ``key`` names columns that tell rows apart; rows that agree in all of them
    are interchangeable.  The driver sees one count per partition only.
    """
    rows = F.xxhash64(*key, F.lit(seed))
    dealt = df.withColumn("__order", F.xxhash64(*key, F.lit(seed + 1))).withColumn("__part", F.pmod(rows, F.lit(PARTITIONS)).cast("int"))
    found = dict(dealt.groupBy("__part").count().collect())
    ends = communication_matrix([found.get(p, 0) for p in range(PARTITIONS)], shards, seed).cumsum(axis=1)
    ends = F.from_json(F.lit(json.dumps(ends.tolist())), "array<array<bigint>>")
    limits = df.sparkSession.range(1).select(F.posexplode(ends).alias("__part", "__ends"))
    local = Window.partitionBy("__part").orderBy("__order", *key)
    sent = (
        dealt.join(F.broadcast(limits), "__part")
        .withColumn("__turn", F.row_number().over(local))
        .withColumn("shard", F.size(F.filter("__ends", lambda end: end < F.col("__turn"))))
        .withColumn("__order", F.xxhash64(*key, F.lit(seed + 2)))
        .drop("__part", "__ends")
    )
    return with_running_total(sent, "shard", ["__order", *key, "__turn"], F.lit(1), "slot").drop("__order", "__turn")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 24 and its slot there, with the size and checksum of the text that arrived."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shard_rows(docs, ["doc_id", "text"], shards=24).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
