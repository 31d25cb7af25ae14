"""Remove passages that repeat an earlier document, found by sorting suffixes.

Texts are packed into batches.  Every 50-byte string holds an anchor: the
stretch of ``GRAM`` bytes with the least hash in it.  Equal strings have equal
anchors, so a first exchange finds the anchors that several documents share,
and a second one sends the text around these to one task for each range of
anchor hashes.  That task sorts the suffixes by a difference cover: it sorts
sampled triples of letters, names them, recurs on the names, merges the
remaining suffixes and compares neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import bring_back, read_corpus, set_aside
from orderlens.session import materialize

#: Bytes of a repeated string, of an anchor, of a batch of texts, and of text for each range of anchor hashes.
SPAN = 50
GRAM = 24
BATCH = 1 << 20
RANGE = 16 << 20
#: Bytes that are hashed at once, and strings that are sorted at once (more only if they are equal).
BLOCK = 1 << 16
SORTED = 1 << 17
#: Parts of a range whose text is unpacked at once.
PARTS = 64
#: Bytes that make one letter of the difference cover; three names of three letters reach beyond SPAN.
LETTER = 6
_LAST = np.iinfo(np.int64).max


def least_hashes(text: np.ndarray) -> np.ndarray:
    """For each start of a ``SPAN``-byte string the least hash of its ``GRAM``-byte stretches."""
    hashes = {1: np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)[text]}
    factor = np.uint64(0x9E3779B97F4A7C15)
    for size in (1, 2, 4, 8):
        h = hashes[size]
        hashes[2 * size] = h[:-size] * factor + (h[size:] ^ h[size:] >> np.uint64(29))
    grams = hashes[16][: len(text) - GRAM + 1] * factor + hashes[8][16:]
    grams ^= grams >> np.uint64(32)
    grams *= factor
    for step in (1, 2, 4, 8, SPAN - GRAM + 1 - 16):
        grams = np.minimum(grams[:-step], grams[step:])
    return grams


def anchored_runs(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor hash, first start and number of starts of each run of strings that share an anchor.

    ``text`` holds all texts of a batch and ``ends`` where each ends.  Strings
    do not cross ends.  The hashes are computed in blocks that fit a cache.
    Least hashes are small numbers; the anchors are mixed again to fill all ranges evenly.
    """
    n = len(text) - SPAN + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int)
    least = np.concatenate([least_hashes(text[i : i + BLOCK + SPAN - 1]) for i in range(0, n, BLOCK)])
    inside = np.ones(len(text), dtype=bool)
    lengths = np.minimum(np.diff(ends, prepend=0), SPAN - 1)
    inside[spread(ends - lengths, lengths)] = False
    inside = inside[:n]
    new = np.ones(n, dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    new[ends[ends < n]] = True
    first = np.flatnonzero(new)
    sizes = np.diff(first, append=n)
    first, sizes = first[inside[first]], sizes[inside[first]]
    pieces = -(-sizes // 64)
    of = np.repeat(np.arange(len(first)), pieces)
    nth = spread(np.zeros_like(pieces), pieces)
    anchors = least[first[of]] * np.uint64(0x9E3779B97F4A7C15)
    anchors ^= anchors >> np.uint64(32)
    return anchors * np.uint64(0x9E3779B97F4A7C15), first[of] + 64 * nth, np.minimum(64, sizes[of] - 64 * nth)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges with these starts and sizes, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def named(*keys: np.ndarray) -> np.ndarray:
    """The rank of each tuple of names among the distinct tuples."""
    name = keys[0]
    for key in keys[1:]:
        name = np.unique(name.astype(np.int64) << 32 | key, return_inverse=True)[1]
    return name


def sorted_suffixes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``starts`` in the order of the suffixes there, compared by 54 bytes at least."""
    n = len(text)
    padded = np.append(text, np.zeros(12 * LETTER, np.uint8))
    letters = np.zeros(n + 11 * LETTER, np.int64)
    for i in range(LETTER):
        letters = letters << 8 | padded[i : i + len(letters)]
    letters = np.unique(letters, return_inverse=True)[1]
    pairs = named(letters[:-LETTER], letters[LETTER:])
    place = np.arange(len(pairs) - LETTER)
    sampled = place[place // LETTER % 3 != 0]
    names = np.zeros(len(padded) + 6 * LETTER, np.int64)
    names[sampled] = named(pairs[sampled], letters[sampled + 2 * LETTER]) + 1
    ranks = np.zeros(len(names), np.int64)
    ranks[sampled] = named(names[sampled], names[sampled + 3 * LETTER], names[sampled + 6 * LETTER])
    one, two = (lambda i: letters[i] << 32 | ranks[i + LETTER]), (lambda i: pairs[i] << 32 | ranks[i + 2 * LETTER])
    kind = starts // LETTER % 3
    rest, first, second = (starts[kind == k] for k in range(3))
    both = np.concatenate([first, second])
    both = both[np.argsort(ranks[both], kind="stable")]
    rest = rest[np.lexsort((two(rest), one(rest)))]
    before = np.searchsorted(np.sort(one(first)), one(rest)) + np.searchsorted(np.sort(two(second)), two(rest))
    merged = np.empty(len(starts), np.int64)
    at = np.arange(len(rest)) + np.maximum.accumulate(before)
    others = np.ones(len(starts), dtype=bool)
    others[at] = False
    merged[at], merged[others] = rest, both
    return merged


def first_owners(text: np.ndarray, starts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each start the least owner of an equal ``SPAN``-byte string."""
    order = np.empty(len(text), np.int64)
    order[starts] = np.arange(len(starts))
    ranked = sorted_suffixes(text, starts)
    words = np.zeros(len(text) - 7, np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | text[i : i + len(words)]
    new = np.zeros(len(ranked), dtype=bool)
    new[0] = True
    for offset in (*range(0, SPAN - 8, 8), SPAN - 8):
        part = words[ranked + offset]
        new[1:] |= part[1:] != part[:-1]
    by_rank = order[ranked]
    least = np.minimum.reduceat(owners[by_rank], np.flatnonzero(new))
    out = np.empty(len(starts), np.int64)
    out[by_rank] = least[np.cumsum(new) - 1]
    return out


def first_owners_of_many(text: np.ndarray, starts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """What :func:`first_owners` finds, for more strings than are sorted at once.

    Equal strings have equal keys, so the strings are dealt by a key and each
    share is sorted by itself, by all bytes of its strings.
    """
    key = np.zeros(len(starts), np.uint32)
    for i in range(0, SPAN, 7):
        key *= np.uint32(0x9E3779B1)
        key += text[starts + i]
    key ^= key >> np.uint32(15)
    shares = (key % np.uint32(-(-2 * len(starts) // SORTED))).astype(np.uint16)
    order = np.argsort(shares, kind="stable")
    windows = np.lib.stride_tricks.sliding_window_view(text, SPAN)
    out = np.empty(len(starts), np.int64)
    for share in np.split(order, np.cumsum(np.bincount(shares))[:-1]):
        if len(share):
            _, which = np.unique(windows[starts[share]].view(f"S{SPAN}").ravel(), return_inverse=True)
            least = np.full(which.max() + 1, _LAST)
            np.minimum.at(least, which, owners[share])
            out[share] = least[which]
    return out


def first_documents(texts: list[bytes], of: np.ndarray, anchors: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The least owner of every ``SPAN``-byte string in the distinct ``texts``, text by text.

    Run i has text ``of[i]``, an anchor and an owner.  Strings of different
    anchors differ, so a text alone with its anchor needs no sorting.
    """
    least = np.full(len(texts), _LAST)
    np.minimum.at(least, of, owners)
    anchor = np.empty(len(texts), np.uint32)
    anchor[of] = anchors
    counts = np.array([len(t) for t in texts]) - SPAN + 1
    first = np.repeat(least, counts)
    _, which, together = np.unique(anchor, return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(together[which] > 1)
    mixed = mixed[np.argsort(which[mixed], kind="stable")]
    before = np.cumsum(counts[mixed]) - counts[mixed]
    portion = before[np.searchsorted(which[mixed], which[mixed])] // SORTED
    for some in np.split(mixed, np.flatnonzero(np.diff(portion)) + 1) if len(mixed) else []:
        text = np.frombuffer(b"".join(texts[i] for i in some), np.uint8)
        lengths = counts[some] + SPAN - 1
        starts = spread(np.cumsum(lengths) - lengths, counts[some])
        find = first_owners if len(starts) <= 2 * SORTED else first_owners_of_many
        found = find(text, starts, np.repeat(least[some], counts[some]))
        first[spread((np.cumsum(counts) - counts)[some], counts[some])] = found
    return first


class Batch:
    """The texts of one row of the packed table, with their runs in the order of their anchors."""

    def __init__(self, row: tuple):
        self.text = np.frombuffer(zstandard.decompress(row.texts), np.uint8)
        self.ends = np.cumsum(np.asarray(row.sizes, dtype=np.int64))
        self.ids = np.asarray(row.ids, dtype=np.int64)
        anchors, starts, sizes = anchored_runs(self.text, self.ends)
        order = np.argsort(anchors, kind="stable")
        self.anchors, self.starts, self.sizes = anchors[order], starts[order], sizes[order]
        self.owners = self.ids[np.searchsorted(self.ends, self.starts, "right")]
        self.first = np.flatnonzero(np.append(True, self.anchors[1:] != self.anchors[:-1])[: len(order)])

    def cuts(self, ranges: int) -> list[tuple[int, int, int]]:
        """Each range of anchor hashes that the batch has, with the first and last of its distinct anchors."""
        bounds = np.array([(r << 64) // ranges for r in range(1, ranges)], np.uint64)
        at = [0, *np.searchsorted(self.anchors[self.first], bounds).tolist(), len(self.first)]
        return [(r, a, b) for r, (a, b) in enumerate(zip(at, at[1:])) if a < b]

    def shared_runs(self, replies: list) -> np.ndarray:
        """Which runs have an anchor that other documents share."""
        return np.repeat(joined(replies), np.diff(self.first, append=len(self.anchors)))


def short(anchors: np.ndarray) -> np.ndarray:
    """Half of each hash, which tells the anchors of one range apart; two that agree are only compared in vain."""
    return (anchors & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def joined(replies: list) -> np.ndarray:
    """The flags that all ranges have sent back, in the order of the ranges."""
    parts = sorted((reply["range"], reply["reply"]) for reply in replies) if replies is not None else []
    return np.concatenate([np.zeros(0, bool), *(unpacked(flags) for _, flags in parts)])


def packed_flags(flags: np.ndarray) -> bytes:
    """Eight flags in a byte, after one byte that says how many places of the last are unused."""
    return bytes([-len(flags) % 8]) + np.packbits(flags).tobytes()


def unpacked(flags: bytes) -> np.ndarray:
    bits = np.frombuffer(flags, np.uint8)
    return np.unpackbits(bits[1:], count=8 * len(bits) - 8 - int(bits[0])).view(bool)


def pack_texts(docs: DataFrame) -> DataFrame:
    """Batches of about ``BATCH`` bytes: ``batch``, ``ids``, ``sizes`` and the joined and compressed ``texts``."""

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def row() -> pd.DataFrame:
            ids, texts = zip(*held)
            return pd.DataFrame({"batch": [number], "ids": [list(ids)], "sizes": [[len(t) for t in texts]], "texts": [zstandard.compress(b"".join(texts), 9)]})

        for part in parts:
            for doc_id, text in zip(part["doc_id"].tolist(), part["text"]):
                held.append((doc_id, bytes(text)))
                size += len(text)
                if size >= BATCH:
                    yield row()
                    number, held, size = number + 1, [], 0
        if held:
            yield row()

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_LAST))).alias("doc_id"), text).mapInPandas(
        pack, "batch long, ids array<long>, sizes array<int>, texts binary"
    )


def ask_ranges(batches: DataFrame, ranges: int, ask: Callable, answer: Callable) -> DataFrame:
    """Send a part of every batch to each range of anchor hashes and collect the answers by batch."""
    asked = batches.mapInPandas(lambda parts: (ask(row) for part in parts for row in part.itertuples()), "range int, batch long, anchors binary, owners binary, sizes binary, texts binary")
    answered = asked.repartition(ranges, "range").groupBy("range").applyInPandas(answer, "range int, batch long, reply binary")
    return materialize(answered.groupBy("batch").agg(F.collect_list(F.struct("range", "reply")).alias("replies")))


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans`` of every document.

    A byte goes if a ``SPAN``-byte string around it also starts in a document
    with a smaller id.  Null text is empty; null ids come after all others.
    """
    packed = materialize(pack_texts(docs))
    total = packed.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    ranges = max(1, total // RANGE)
    columns = ["range", "batch", "anchors", "owners", "sizes", "texts"]

    def ask_anchors(row: tuple) -> pd.DataFrame:
        batch = Batch(row)
        keys = short(batch.anchors[batch.first])
        least, most = (f.reduceat(batch.owners, batch.first) if len(keys) else keys for f in (np.minimum, np.maximum))
        parts = [(r, row.batch, keys[a:b].tobytes(), (least != most)[a:b].tobytes(), b"", b"") for r, a, b in batch.cuts(ranges)]
        return pd.DataFrame(parts, columns=columns)

    def find_shared(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(rows["anchors"]), np.uint32)
        several = np.frombuffer(b"".join(rows["owners"]), bool)
        _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
        shared = times > 1
        shared[which[several]] = True
        return answers(rows, shared[which], [len(p) // 4 for p in rows["anchors"]])

    def answers(rows: pd.DataFrame, flags: np.ndarray, sizes: list[int]) -> pd.DataFrame:
        ends = np.cumsum(sizes).tolist()
        replies = [packed_flags(flags[a:b]) for a, b in zip([0, *ends], ends)]
        return pd.DataFrame({"range": rows["range"], "batch": rows["batch"], "reply": replies})

    def ask_strings(row: tuple) -> pd.DataFrame:
        batch, parts = Batch(row), []
        shared = batch.shared_runs(row.replies)
        keys = short(batch.anchors)
        ends = np.append(batch.first, len(batch.anchors))
        for r, a, b in batch.cuts(ranges):
            chosen = ends[a] + np.flatnonzero(shared[ends[a] : ends[b]])
            if len(chosen):
                anchors, owners, sizes = keys[chosen], batch.owners[chosen], batch.sizes[chosen]
                text = batch.text[spread(batch.starts[chosen], sizes + SPAN - 1)].tobytes()
                parts.append((r, row.batch, anchors.tobytes(), owners.tobytes(), sizes.astype(np.uint8).tobytes(), zstandard.compress(text)))
        return pd.DataFrame(parts, columns=columns)

    def find_repeats(rows: pd.DataFrame) -> pd.DataFrame:
        portions = [rows.iloc[i : i + PARTS] for i in range(0, len(rows), PARTS)]
        distinct: dict[bytes, int] = {}
        of = [numbered(portion, distinct) for portion in portions]
        anchors, owners = (np.frombuffer(b"".join(rows[c]), t) for c, t in (("anchors", np.uint32), ("owners", np.int64)))
        counts = np.array([len(s) for s in distinct]) - SPAN + 1
        before = np.cumsum(counts) - counts
        first = first_documents(list(distinct), np.concatenate(of), anchors, owners)
        out = []
        for portion, which in zip(portions, of):
            sizes, owners = run_sizes(portion), np.frombuffer(b"".join(portion["owners"]), np.int64)
            repeated = first[spread(before[which], sizes)] < np.repeat(owners, sizes)
            out.append(answers(portion, repeated, [int(np.frombuffer(s, np.uint8).sum(dtype=np.int64)) for s in portion["sizes"]]))
        return pd.concat(out)

    def run_sizes(rows: pd.DataFrame) -> np.ndarray:
        return np.frombuffer(b"".join(rows["sizes"]), np.uint8).astype(np.int64)

    def numbered(rows: pd.DataFrame, distinct: dict[bytes, int]) -> np.ndarray:
        """The number of each run's text in ``distinct``, which takes the new ones."""
        raw, ends = b"".join(map(zstandard.decompress, rows["texts"])), np.cumsum(run_sizes(rows) + SPAN - 1).tolist()
        return np.array([distinct.setdefault(raw[a:b], len(distinct)) for a, b in zip([0, *ends], ends)], np.int32)

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                batch = Batch(row)
                chosen = np.flatnonzero(batch.shared_runs(row.replies))
                starts = spread(batch.starts[chosen], batch.sizes[chosen])[joined(row.repeats)]
                change = np.bincount(starts, minlength=len(batch.text) + 1) - np.bincount(starts + SPAN, minlength=len(batch.text) + 1)
                removed = np.cumsum(change)[:-1] > 0
                yield pd.DataFrame([describe(batch, removed, a, b) for a, b in zip(np.append(0, batch.ends[:-1]), batch.ends)], columns=["text_hash", "kept", "n_bytes", "n_removed", "n_spans"]).assign(doc_id=row.ids)

    def describe(batch: Batch, removed: np.ndarray, a: int, b: int) -> tuple:
        text, gone = batch.text[a:b], removed[a:b]
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        return hashlib.md5(text.tobytes()).hexdigest(), text[~gone].tobytes(), b - a, int(gone.sum()), spans

    shared = packed.join(ask_ranges(packed, ranges, ask_anchors, find_shared), "batch", "left")
    repeats = ask_ranges(shared, ranges, ask_strings, find_repeats).withColumnRenamed("replies", "repeats")
    cleaned = shared.join(repeats, "batch", "left").mapInPandas(
        cut, "text_hash string, kept binary, n_bytes long, n_removed long, n_spans long, doc_id long"
    )
    return cleaned.withColumn("doc_id", F.when(F.col("doc_id") != int(_LAST), F.col("doc_id")))


def passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without repeated passages; those of which nothing is left go.

    A removed span may cut a character, the rest of which becomes U+FFFD.
    """
    held = set_aside(docs, "doc_id", "text")
    cleaned = (
        repeated_bytes(held.select("doc_id", "text"))
        .where("n_removed > 0")
        .select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.make_valid_utf8(F.col("kept").cast("string")).alias("__kept"))
        .dropDuplicates(["__id", "__hash"])
    )
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.md5(F.col("text").cast("binary")) == F.col("__hash"))
    left = held.join(cleaned, same, "left").where("__kept IS NULL OR __kept != ''")
    return bring_back(left.withColumn("text", F.coalesce("__kept", "text")), docs.columns)
