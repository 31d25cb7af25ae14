"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is the majority vote of the hashes of all word shingles.
Fingerprints within a few bits of each other agree in some pair of bit ranges,
so only those that share such a pair are compared.  The comparison is
bit-sliced: the fingerprints of a block are stored as 64 bit planes, and one
pass over the planes updates the distances of all neighbours at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderlens.llm.common import bring_back, read_corpus, set_aside
from orderlens.llm.components import connected_components
from orderlens.session import materialize

#: Fingerprints of one bucket that a task compares with as many others at once; larger buckets are cut into pieces.
PIECE = 4096


def simhash(text: str, width: int = 3, seed: int = 42) -> int:
    """The 64-bit fingerprint of a text (as a signed number); 0 without words.

    Shingles are ``width`` consecutive words in ASCII lower case, joined by a
    blank and counted as often as they occur; a shorter text is one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    spans = list(zip(starts, ends[width - 1 :])) or [(0, len(joined) + 1)]
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), 65_536):
        hashes = [xxhash.xxh64_intdigest(joined[a : b - 1], seed) for a, b in spans[at : at + 65_536]]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(spans), bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    return texts.map(simhash).astype("int64")


def near_pairs(prints: np.ndarray, groups: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints of one group that differ in ``radius`` bits or fewer.

    ``groups`` is sorted.  Row i is compared with row i + lag for all rows at
    once.  The counters start so that they overflow beyond the radius; a pass
    ends as soon as every pair of the block has overflowed.
    """
    n = len(prints)
    bits = np.unpackbits(prints.astype("<i8").view(np.uint8), bitorder="little").reshape(n, 64).T
    shifted = [np.packbits(bits[:, s:], axis=1) for s in range(min(8, n))]
    largest = np.bincount(np.unique(groups, return_inverse=True)[1]).max()
    width = max(1, radius.bit_length())
    start = (1 << width) - 1 - radius
    for lag in range(1, largest):
        together = groups[:-lag] == groups[lag:]
        others = shifted[lag % 8][:, lag // 8 :]
        planes = shifted[0][:, : others.shape[1]]
        counters = [np.full(others.shape[1], 255 if start >> b & 1 else 0, np.uint8) for b in range(width)]
        over = np.packbits(~together)
        for plane in range(64):
            carry = planes[plane] ^ others[plane]
            for b in range(width):
                counters[b], carry = counters[b] ^ carry, counters[b] & carry
            over |= carry
            if plane % 8 == 7 and (over == 255).all():
                break
        else:
            i = np.flatnonzero(np.unpackbits(~over)[: n - lag] & together)
            yield i, i + lag


def least_linked(prints: np.ndarray, groups: np.ndarray, radius: int) -> np.ndarray:
    """For each row the first row of its group that a chain of near pairs leads to."""
    root = np.arange(len(prints))
    for left, right in near_pairs(prints, groups, radius):
        apart = root[left] != root[right]
        if apart.any():
            for a, b in zip(left[apart].tolist(), right[apart].tolist()):
                while root[a] != a:
                    a = root[a]
                while root[b] != b:
                    b = root[b]
                root[max(a, b)] = min(a, b)
            while (root[root] != root).any():
                root = root[root]
    return root


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (``node``, ``root``) that connect all distinct ``fingerprint``s within ``radius`` bits of each other.

    The bits are cut into ``radius + 2`` ranges; two near fingerprints agree in
    two of them at least, which together are the bucket.  A bucket of more than
    ``PIECE`` fingerprints is cut into pieces, and every two pieces meet in a task.
    """
    cuts = np.linspace(0, 64, radius + 3).astype(int).tolist()
    ranges = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    masks = [signed(a | b) for a, b in combinations(ranges, 2)]
    buckets = [F.xxhash64(F.lit(t), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long"))) for t, m in enumerate(masks)]
    keyed = prints.select("fingerprint", F.explode(F.array(*buckets)).alias("bucket"))
    shared = keyed.groupBy("bucket").count().where("count > 1")
    pieces = F.ceil(F.col("count") / PIECE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("pieces"))
    meetings = F.transform(F.expr("sequence(0, pieces - 1)"), lambda p: F.xxhash64("bucket", F.least(p, own), F.greatest(p, own)))
    met = (
        keyed.join(shared, "bucket")
        .withColumn("pieces", pieces)
        .select("fingerprint", F.explode(meetings).alias("meeting"))
        .repartition("meeting")
        .sortWithinPartitions("meeting", "fingerprint")
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["fingerprint"].to_numpy()
        root = least_linked(prints, rows["meeting"].to_numpy(), radius)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"node": prints[linked], "root": prints[root[linked]]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            ended = batch["meeting"].to_numpy() != batch["meeting"].iloc[-1]
            if ended.any() or waiting and waiting[-1]["meeting"].iloc[-1] != batch["meeting"].iloc[-1]:
                yield link(pd.concat([*waiting, batch[ended]]))
                waiting = []
            waiting.append(batch[~ended])
        if waiting:
            yield link(pd.concat(waiting))

    return met.mapInPandas(compare, "node long, root long").distinct()


def group_near_duplicates(docs: DataFrame, radius: int = 3) -> DataFrame:
    """Add ``fingerprint``, ``root`` (the group's least fingerprint) and ``component_id`` (its least ``doc_id``).

    Documents are in one group if a chain of fingerprints, each within
    ``radius`` bits of the next, connects them.  Null text has no words; all
    documents without words have fingerprint 0.  Null ids are ignored when the least is taken.
    """
    printed = materialize(docs.withColumn("fingerprint", fingerprint(F.coalesce("text", F.lit("")))))
    prints = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(prints.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return printed.join(rooted.select("fingerprint", "root").join(groups, "root"), "fingerprint", "left")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the least id of its near-duplicate group."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return group_near_duplicates(docs).select("doc_id", digits.alias("fingerprint"), "component_id")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the least id."""
    grouped = group_near_duplicates(set_aside(docs, "doc_id", "text"))
    first = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["root"])
    return bring_back(first, docs.columns)
