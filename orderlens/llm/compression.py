"""Compress vectors into short codes: one codebook entry for each part of a vector.

Vectors are cut into consecutive parts, and every part position has its own
small codebook, fitted by rounds of assigning parts to entries and averaging
them.  All arithmetic is on integers, so results do not depend on how the work
is split.  The distinct parts of a position form a lexicographic trie: the
distances from all entries are added up dimension by dimension on the way down,
once for all parts that begin alike, and each leaf takes the nearest entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_corpus
from orderlens.session import materialize

#: Parts of a vector, entries of a codebook, rounds of fitting, and what a component is multiplied by before it is floored.
PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Trie nodes of one level whose distances are held at once.
BREADTH = 4096


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``, distinct and in lexicographic order, the nearest of ``entries`` and its squared distance.

    The trie is walked depth first, up to ``BREADTH`` sibling nodes at a time.
    A node is known by the first row below it.  Of equally near entries the first is taken.
    """
    rows, width = parts.shape
    nearest, distance = np.zeros(rows, dtype=np.int64), np.zeros(rows, dtype=np.int64)
    # The first dimension in which a row leaves the path of the one before.
    turn = np.append(0, (parts[1:] != parts[:-1]).argmax(axis=1))[:rows]

    def descend(depth: int, nodes: np.ndarray, behind: int, sums: np.ndarray) -> None:
        if depth == width:
            nearest[nodes] = sums.argmin(axis=1)
            distance[nodes] = sums.min(axis=1)
            return
        children = np.flatnonzero(turn[nodes[0] + 1 : behind] <= depth) + nodes[0] + 1
        children = np.union1d(nodes, children)
        for at in range(0, len(children), BREADTH):
            some = children[at : at + BREADTH]
            end = children[at + BREADTH] if at + BREADTH < len(children) else behind
            gaps = parts[some, depth, None] - entries[:, depth]
            descend(depth + 1, some, end, sums[np.searchsorted(nodes, some, side="right") - 1] + gaps * gaps)

    if rows:
        descend(0, np.zeros(1, dtype=np.int64), rows, np.zeros((1, len(entries)), dtype=np.int64))
    return nearest, distance


def cut_points(width: int, parts: int) -> list[int]:
    """Where vectors of ``width`` are cut; parts are equal if ``parts`` divides ``width``, else one longer at the end."""
    return [width * p // parts for p in range(parts + 1)]


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Vectors without null or non-finite components, these multiplied by ``scale`` and rounded down."""
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = vectors.where((F.size("embedding") > 0) & F.forall("embedding", sound))
    return usable.withColumn("embedding", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")))


def fit_codebooks(scaled: DataFrame, parts: int, entries: int, rounds: int) -> list[np.ndarray]:
    """The codebook of each part position, fitted on all vectors.

    The first entries are the parts of the vectors with the least ``vec_id``.
    Equal parts are counted once and for all before the rounds.  A round sends
    the codebooks to the tasks, and these return the sums of each entry.
    """
    first = scaled.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    if not first:
        return []
    cuts = cut_points(len(first[0][0]), parts)
    start = np.array([row[0] for row in first], dtype=np.int64)
    books = [start[:, lo:hi] for lo, hi in zip(cuts, cuts[1:])]
    pieces = [F.slice("embedding", lo + 1, hi - lo) for lo, hi in zip(cuts, cuts[1:])]
    counted = scaled.select(F.posexplode(F.array(*pieces)).alias("position", "part")).groupBy("position", "part").count()
    counted = materialize(counted.repartitionByRange("position", "part").sortWithinPartitions("position", "part"))
    for _ in range(rounds):
        now = books

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for position, rows in batch.groupby("position"):
                    part, count = np.stack(rows["part"].to_numpy()), rows["count"].to_numpy()
                    entry, _ = nearest_entries(part, now[position])
                    used, place = np.unique(entry, return_inverse=True)
                    sums = np.zeros((len(used), part.shape[1]), dtype=np.int64)
                    np.add.at(sums, place, part * count[:, None])
                    yield pd.DataFrame({"position": position, "entry": used, "count": np.bincount(place, count).astype(np.int64), "sums": list(sums)})

        added = counted.mapInPandas(add_up, "position int, entry int, count long, sums array<long>")
        each = added.select("position", "entry", "count", F.posexplode("sums").alias("at", "sum"))
        totals = each.groupBy("position", "entry", "at").agg(F.sum("sum").alias("sum"), F.sum("count").alias("count"))
        books = [book.copy() for book in now]
        for row in totals.collect():
            books[row.position][row.entry, row.at] = row.sum // row["count"]
    return books


def with_codes(scaled: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Add ``codes``, the nearest entry for each part, and ``error``, the sum of the squared distances."""
    cuts = np.cumsum([0, *[book.shape[1] for book in books]])

    @F.pandas_udf("codes array<int>, error long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = np.stack(batch.to_numpy())
            found = []
            for book, lo, hi in zip(books, cuts, cuts[1:]):
                distinct, place = np.unique(vectors[:, lo:hi], axis=0, return_inverse=True)
                found.append([column[place.ravel()] for column in nearest_entries(distinct, book)])
            codes, errors = (np.stack([f[side] for f in found], axis=1) for side in (0, 1))
            yield pd.DataFrame({"codes": list(codes), "error": errors.sum(axis=1)})

    coded = scaled.withColumn("coded", encode("embedding"))
    return coded.withColumns({"codes": F.col("coded.codes"), "error": F.col("coded.error")}).drop("coded")


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, list[np.ndarray]]:
    """``vectors`` with ``codes`` and ``error`` in place of ``embedding``, and the codebooks.

    Vectors that are null or empty or hold null or non-finite components are
    left out; all others must have one length.  Components should stay below
    2**28 once multiplied, so that squared distances are exact.  Repeated rows
    count each time, and vectors without ``vec_id`` come last when the first
    entries are chosen.  Without vectors there are no codebooks and no rows.
    """
    columns = vectors.select("vec_id", "embedding", F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c not in ("vec_id", "embedding")], F.lit(0).alias("__")).alias("__rest"))
    scaled = materialize(scaled_vectors(columns, scale))
    books = fit_codebooks(scaled, parts, entries, rounds)
    rest = [c for c in vectors.columns if c not in ("vec_id", "embedding", "codes", "error")]
    coded = with_codes(scaled, books) if books else scaled.withColumns({"codes": F.lit(None).cast("array<int>"), "error": F.lit(None).cast("long")})
    return coded.select("vec_id", *[F.col(f"__rest.`{c}`").alias(c) for c in rest], "codes", "error"), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and position within the part, with commas between."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code in hexadecimal with its error, that of all embeddings of its label, and a digest of the codebooks."""
    coded, books = compress_vectors(read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    coded = materialize(coded)
    # Null labels are joined as a label of their own.
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "__label")
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("__label"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
