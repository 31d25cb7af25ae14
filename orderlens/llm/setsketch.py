"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A document's set of shingles is summed up in SetSketch registers: for each of
many hash functions the least value over the set, rounded to exponentially
spaced steps and cut off at both ends.  Sketches of parts of a set merge by
taking the greater registers.  Similar sets agree in many registers, so sets
that agree in a band of them are candidates; how registers of two sets of known
size compare gives the likeliest similarity, and pairs that may be similar
enough are compared on their full sets.

Large groups are not expanded into all pairs: candidates meet in a task with
their full sets, sets that are already connected are not compared again, and
only one link for each set leaves the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_corpus
from orderlens.llm.components import connected_components
from orderlens.session import materialize

#: Words in a shingle and the least similarity of linked documents, in percent.
WIDTH, PERCENT = 4, 80
#: Bands and the registers in each.  Sets of similarity 0.8 agree in no band with a chance of one in ten million.
BANDS, BAND = 30, 4
REGISTERS = BANDS * BAND
#: Each step of a register stands for values this much smaller; the rate of the exponential values; the largest register.
BASE, RATE, LARGEST = 1.001, 20, (1 << 16) - 1
#: Pairs are compared in full if their likeliest similarity is at least this, far below any that 120 registers give to a linked pair.
CUT = 0.55
#: Shingles in the sets of one bucket that a task compares with as many others; larger buckets are cut into pieces.
PIECE = 1 << 20

#: Most candidates whose places are sent to every task (128 MB), so that texts stay where they are; more meet them in a shuffle.
SENT_ROWS = 1 << 23

_DRAW = np.random.default_rng(42)
MULTIPLIERS = _DRAW.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; a text of fewer words is one shingle, without words there is none."""
    words = text.encode("utf-8", "replace").lower().split()
    if len(words) < WIDTH:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), 1)] if words else [], dtype=np.uint64)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype=np.uint64)
    mixed = hashes[: len(hashes) - WIDTH + 1].copy()
    for k in range(1, WIDTH):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(hashes) - WIDTH + 1 + k]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set that is not empty."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[at : at + 1024, None] * MULTIPLIERS).min(axis=0), out=least)
    values = -np.log1p(-np.minimum((least + 1.0) / 2.0**64, 1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(values) / np.log(BASE)), 0, LARGEST).astype("<u2")


def likeliest_similarity(greater: np.ndarray, less: np.ndarray, size: int, others: np.ndarray) -> np.ndarray:
    """The Jaccard similarity that makes it likeliest that so many registers of a set are greater or less than those of another.

    The sizes of both sets are known.  The derivative of the likelihood is
    zero where ``m u v J^2 - b J + u v same`` is.
    """
    u = size / (size + others)
    v, same = 1 - u, REGISTERS - greater - less
    b = u * u * (same + less) + v * v * (same + greater)
    return (b - np.sqrt(np.maximum(b * b - 4 * REGISTERS * (u * v) ** 2 * same, 0))) / (2 * REGISTERS * u * v)


def link_sets(registers: np.ndarray, sizes: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that connect all sets which links lead to from each other, one for each set but the first of a group.

    ``shingles`` holds the sets behind each other.  Sets that are like most others come first, as they connect many.
    """
    distinct, numbers = np.unique(shingles, return_inverse=True)
    starts, marked = np.cumsum(sizes) - sizes, np.zeros(len(distinct), dtype=bool)
    root, waiting = np.arange(len(sizes)), np.ones(len(sizes), dtype=bool)
    left, right = [], []
    typical = (registers == np.median(registers, axis=0)).sum(axis=1)
    for i in np.argsort(-typical, kind="stable").tolist():
        waiting[i] = False
        near = np.flatnonzero(waiting & (root != root[i]) & (100 * np.minimum(sizes, sizes[i]) >= PERCENT * np.maximum(sizes, sizes[i])))
        others = registers[near]
        found = likeliest_similarity((registers[i] > others).sum(axis=1), (registers[i] < others).sum(axis=1), sizes[i], sizes[near])
        near = near[found >= CUT]
        if not len(near):
            continue
        own = numbers[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        behind = np.cumsum(sizes[near])
        members = np.arange(behind[-1]) + np.repeat(starts[near] - behind + sizes[near], sizes[near])
        shared = np.add.reduceat(marked[numbers[members]], behind - sizes[near], dtype=np.int64)
        marked[own] = False
        near = near[100 * shared >= PERCENT * (sizes[i] + sizes[near] - shared)]
        joined, first = np.unique(root[near], return_index=True)
        left += [i] * len(first)
        right += near[first].tolist()
        root[np.isin(root, joined)] = root[i]
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64)


def whole_groups(batches: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``column``, in tables that hold all rows of their groups."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        last = batch[column] == batch[column].iloc[-1]
        if waiting and waiting[0][column].iloc[0] != batch[column].iloc[-1]:
            yield pd.concat([*waiting, batch[~last]])
            waiting = []
        elif not last.all():
            yield batch[~last]
        waiting.append(batch[last])
    if waiting:
        yield pd.concat(waiting)


def meet(sets: DataFrame) -> DataFrame:
    """``meeting`` and ``key``: which sets are to be compared with each other, as they agree in a band of registers.

    Buckets with the same sets are compared once.  A bucket of more than
    ``PIECE`` shingles is cut into pieces, and every two pieces meet in a task.
    """
    bands = [F.xxhash64(F.lit(t), F.substring("registers", 2 * BAND * t + 1, 2 * BAND)) for t in range(BANDS)]
    keyed = sets.select("key", "n_shingles", F.explode(F.array(*bands)).alias("bucket"))
    shared = keyed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"), F.bit_xor(F.xxhash64("key")).alias("members")
    )
    once = shared.where("n > 1").groupBy("n", "size", "members").agg(F.min("bucket").alias("bucket"))
    pieces = F.ceil(F.col("size") / PIECE).cast("int")
    own = F.pmod(F.xxhash64("key"), pieces)
    meetings = F.transform(F.sequence(F.lit(0), pieces - 1), lambda p: F.xxhash64("bucket", F.least(p, own), F.greatest(p, own)))
    return keyed.join(once, "bucket").select("key", F.explode(meetings).alias("meeting"))


def similar_sets(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``root``: every set that is linked to one of lesser ``key``, with the least that links lead to.

    ``sets`` has ``key``, ``n_shingles``, ``registers`` and the ``row`` of one of its texts in ``texts``.
    """

    @F.pandas_udf("binary")
    def list_shingles(column: pd.Series) -> pd.Series:
        return column.map(lambda text: shingle_set(text).tobytes())

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "meeting"):
            keys, sizes = rows["key"].to_numpy(), rows["n_shingles"].to_numpy()
            registers = np.frombuffer(b"".join(rows["registers"]), dtype="<u2").reshape(-1, REGISTERS)
            starts = np.flatnonzero(np.diff(rows["meeting"].to_numpy())) + 1
            for lo, hi in zip([0, *starts], [*starts, len(rows)]):
                shingles = np.frombuffer(b"".join(rows["shingles"].iloc[lo:hi]), dtype=np.uint64)
                i, j = link_sets(registers[lo:hi], sizes[lo:hi], shingles)
                a, b = keys[lo:hi][i], keys[lo:hi][j]
                yield pd.DataFrame({"node": np.maximum(a, b), "root": np.minimum(a, b)})

    meetings = materialize(meet(sets))
    needed = materialize(sets.join(meetings, "key", "left_semi").select("row", "key"))
    sent = F.broadcast(needed) if needed.count() <= SENT_ROWS else needed
    listed = texts.join(sent, "row").select("key", list_shingles("text").alias("shingles"))
    gathered = meetings.join(sets.drop("row"), "key").join(listed, "key").repartition("meeting").sortWithinPartitions("meeting")
    return connected_components(gathered.mapInPandas(link, "node long, root long").distinct())


def group_similar(docs: DataFrame) -> DataFrame:
    """One row per document with its ``doc_id``, ``n_shingles`` and ``component_id``, the least ``doc_id`` that links lead to.

    Words are separated by ASCII white space and A-Z count as a-z.  Texts that
    are null or have no words have no shingles and are linked with nothing.
    Null ids are ignored when the least is taken; rows with the same id are
    documents of their own.  Equal sets are compared once, by a 64-bit key.
    """

    @F.pandas_udf("n_shingles long, key long, registers binary")
    def summarize(column: pd.Series) -> pd.DataFrame:
        rows = []
        for text in column:
            shingles = shingle_set(text)
            key = int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64)) if len(shingles) else None
            rows.append((len(shingles), key, sketch(shingles).tobytes() if len(shingles) else None))
        return pd.DataFrame(rows, columns=["n_shingles", "key", "registers"]).astype({"key": "Int64"})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.monotonically_increasing_id())
    sketched = materialize(texts.withColumn("found", summarize("text")).select("doc_id", "row", "text", "found.*"))
    sets = materialize(
        sketched.where("key IS NOT NULL").groupBy("key")
        .agg(F.min("row").alias("row"), F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n_shingles"), F.max("registers").alias("registers"))
    )
    roots = similar_sets(sets.drop("first_id"), sketched.select("row", "text")).withColumnRenamed("node", "key")
    rooted = sets.select("key", "first_id").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("key", "component_id")
    return sketched.select("doc_id", "n_shingles", "key").join(named, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates, and whether it is the one to keep."""
    grouped = group_similar(read_corpus(spark, data_dir, "documents"))
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))
