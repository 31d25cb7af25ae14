"""Align the tokens that two tokenizers make of the same texts.

Tokens of both kinds end at byte positions of the text.  Where both end, the
text is cut, and all tokens between two cuts form a group whose tokens are
linked with each other.  A NumPy state vector holds one pair of pointers for
every stretch of every document at hand; each step moves all pointers on by one
token, emits the links under them and the cuts they have reached, and drops
the stretches that are done.  How many documents link two token ids is counted
over the whole corpus and read back for every document.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_corpus
from orderlens.session import materialize

#: How the byte-level vocabulary cuts a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that one pair of pointers walks over.
STRETCH = 512
#: Characters of text whose documents are aligned together; a longer document is aligned alone.
CHUNK = 2 << 20
#: Marks the space in front of a word in the pieces of the second vocabulary.
WORD_START = "▁"


class Tokenizers:
    """A byte-level vocabulary (A, ``tiktoken`` ranks) and one of pieces (B, ``sentencepiece``)."""

    def __init__(self, ranks_file: str, pieces_file: str):
        with open(ranks_file, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        self.a_bytes = np.empty(max(ranks.values()) + 1, dtype=object)
        self.a_bytes[list(ranks.values())] = list(ranks)
        size = self.b.get_piece_size()
        spell = lambda i, piece: bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(WORD_START, " ").encode()
        self.b_bytes = np.array([spell(i, self.b.id_to_piece(i)) for i in range(size)], dtype=object)
        self.a_lengths, self.b_lengths = (np.array([len(t or b"") for t in table]) for table in (self.a_bytes, self.b_bytes))
        # What a token adds to the description of its group: its number and what separates it from the next one.
        a_marks = [f"{i}{mark}" for i in range(len(self.a_bytes)) for mark in ",|"]
        b_marks = [f"{i}{mark}" for i in range(size) for mark in ",;"]
        self.marks = np.array(a_marks + b_marks, dtype=object)
        self.first_b_mark = len(a_marks)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of A and B for each text behind a space; none where the tokens do not spell that text."""
        none = np.zeros(0, dtype=np.int32)
        coded = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            spaced = f" {text}"
            a, b = np.array(self.a.encode_ordinary(spaced), dtype=np.int32), np.array(b, dtype=np.int32)
            spelled = spaced.encode()
            whole = text and all(b"".join(t[ids].tolist()) == spelled for t, ids in ((self.a_bytes, a), (self.b_bytes, b)))
            coded.append((a, b) if whole else (none, none))
        return coded


@lru_cache(maxsize=1)
def load_tokenizers(ranks_name: str, pieces_name: str) -> Tokenizers:
    """The tokenizers of two files that the session has distributed, built once in a process."""
    return Tokenizers(SparkFiles.get(ranks_name), SparkFiles.get(pieces_name))


def merge_in_lockstep(a_ends: np.ndarray, b_ends: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index pairs of the tokens that overlap, in no order, and whether both tokens of a pair end together.

    ``a_ends`` and ``b_ends`` are the ascending ends of all tokens of the
    documents, which lie behind each other between ``bounds``.
    """
    counts = -(-np.diff(bounds) // STRETCH)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.repeat(bounds[:-1], counts) + nth * STRETCH
    stop = np.minimum(start + STRETCH, np.repeat(bounds[1:], counts))
    i, j = (np.searchsorted(ends, start, side="right").astype(np.int32) for ends in (a_ends, b_ends))
    a_ends, b_ends = (np.append(ends, np.iinfo(ends.dtype).max) for ends in (a_ends, b_ends))
    links, others, cuts = [i[:0]], [j[:0]], [np.zeros(0, dtype=bool)]
    while len(i):
        a, b = a_ends[i], b_ends[j]
        going = np.minimum(a, b) <= stop
        if not going.all():
            i, j, stop, a, b = i[going], j[going], stop[going], a[going], b[going]
        links.append(i)
        others.append(j)
        cuts.append(a == b)
        i, j = i + (a <= b), j + (b <= a)
    return np.concatenate(links), np.concatenate(others), np.concatenate(cuts)


def tally(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys`` in order, each with the sum of its ``weights`` (1 each if not given)."""
    if weights is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(weights[order], first) if len(first) else weights


def all_pairs(a_group: np.ndarray, a: np.ndarray, b_group: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each group with tokens ``a`` and ``b`` all pairs of different ids: group, both ids and how often they meet."""
    (a_keys, a_times), (b_keys, b_times) = tally(a_group << 32 | a), tally(b_group << 32 | b)
    of_a, of_b = a_keys >> 32, b_keys >> 32
    first, behind = np.searchsorted(of_b, of_a), np.searchsorted(of_b, of_a, side="right")
    counts = behind - first
    left = np.repeat(np.arange(len(of_a)), counts)
    right = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)
    ids = 0xFFFFFFFF
    return of_a[left], a_keys[left] & ids, b_keys[right] & ids, a_times[left] * b_times[right]


class Links(NamedTuple):
    """What :func:`align_chunk` finds: arrays by document, and the linked ids of the chunk."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups_sha256: list[str]
    #: Distinct linked ids (A in the upper half, B in the lower) and how many of the documents link them.
    pairs: np.ndarray
    holders: np.ndarray
    #: By document: its distinct pairs as places in ``pairs``, and the links of each.
    document: np.ndarray
    place: np.ndarray
    times: np.ndarray


def align_chunk(texts: list[str], tokenizers: Tokenizers) -> Links:
    """Align the tokens of some documents with each other."""
    coded = tokenizers.encode(texts)
    n_a, n_b = (np.array([len(ids[side]) for ids in coded], dtype=np.int64) for side in (0, 1))
    a, b = (np.concatenate([ids[side] for ids in coded]) for side in (0, 1))
    a_ends, b_ends = np.cumsum(tokenizers.a_lengths[a]), np.cumsum(tokenizers.b_lengths[b])
    a_bounds, b_bounds = (np.concatenate([[0], np.cumsum(n)]) for n in (n_a, n_b))
    i, j, cut = merge_in_lockstep(a_ends, b_ends, np.concatenate([[0], a_ends])[a_bounds])
    # Groups run from cut to cut: by the number of tokens before them and in them.
    a_behind, b_behind = np.sort(i[cut]).astype(np.int64) + 1, np.sort(j[cut]).astype(np.int64) + 1
    a_size, b_size = np.diff(a_behind, prepend=0), np.diff(b_behind, prepend=0)
    groups = np.arange(len(a_size))
    a_group, b_group = np.repeat(groups, a_size), np.repeat(groups, b_size)
    group_document = np.searchsorted(a_bounds, a_behind - 1, side="right") - 1

    # With one token on a side, overlapping tokens are all that a group links; other groups link more.
    wide = (a_size > 1) & (b_size > 1)
    narrow = ~wide[a_group[i]]
    i, j = i[narrow], j[narrow]
    a_wide, b_wide = wide[a_group], wide[b_group]
    more = all_pairs(a_group[a_wide], a[a_wide].astype(np.int64), b_group[b_wide], b[b_wide].astype(np.int64))
    linked = np.concatenate([a[i].astype(np.int64) << 32 | b[j], more[1] << 32 | more[2]])
    document = np.concatenate([group_document[a_group[i]], group_document[more[0]]])
    pairs, place = np.unique(linked, return_inverse=True)
    held, times = tally(document * max(len(pairs), 1) + place, np.concatenate([np.ones(len(i), dtype=np.int64), more[3]]))
    document, place = np.divmod(held, max(len(pairs), 1))

    marks = np.empty(len(a) + len(b), dtype=np.int32)
    a_last, b_last = (np.arange(len(g)) == behind[g] - 1 for g, behind in ((a_group, a_behind), (b_group, b_behind)))
    marks[np.arange(len(a)) + (b_behind - b_size)[a_group]] = 2 * a + a_last
    marks[np.arange(len(b)) + a_behind[b_group]] = tokenizers.first_b_mark + 2 * b + b_last
    described = ["".join(tokenizers.marks[marks[lo:hi]].tolist())[:-1] for lo, hi in zip(a_bounds + b_bounds, (a_bounds + b_bounds)[1:])]
    return Links(
        n_a, n_b, np.bincount(group_document, minlength=len(texts)),
        np.bincount(group_document, a_size * b_size, minlength=len(texts)).astype(np.int64),
        [hashlib.sha256(d.encode()).hexdigest() if d else "" for d in described],
        pairs, np.bincount(place, minlength=len(pairs)), document, place, times,
    )


def pack(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(np.concatenate([a.astype(np.int32) for a in arrays]).tobytes(), 1)


def unpack(packed: bytes, parts: int) -> list[np.ndarray]:
    return np.split(np.frombuffer(zstandard.decompress(packed), dtype=np.int32), parts)


def chunks(rows: pd.DataFrame, size: int) -> Iterator[pd.DataFrame]:
    """The rows in runs of about ``size`` characters of text."""
    number = np.cumsum(rows["text"].str.len().to_numpy()) // size
    for run in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(number)) + 1):
        yield rows.iloc[run]


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def align_documents(docs: DataFrame, ranks_file: str, pieces_file: str, chunk_size: int = CHUNK) -> DataFrame:
    """One row per document with its ``doc_id``, its counts of tokens, groups and links, and a digest of its groups.

    ``n_best`` is the number of links that are the most common ones of their
    first id, ``count_sum`` the sum of how many documents link the same ids,
    both over the links of the document.  Text is encoded behind a space and
    special tokens are plain text.  Null and empty texts, and those that a
    tokenizer does not spell back, have no tokens: all numbers are 0 and the
    digest is empty.  Rows with the same or no ``doc_id`` count as documents of
    their own, and other columns are left out.
    """
    docs.sparkSession.sparkContext.addFile(ranks_file)
    docs.sparkSession.sparkContext.addFile(pieces_file)
    names = os.path.basename(ranks_file), os.path.basename(pieces_file)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers, chunk = load_tokenizers(*names), TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in chunks(batch, chunk_size):
                found = align_chunk(rows["text"].tolist(), tokenizers)
                steps = np.diff(found.place, prepend=0)
                lengths = np.bincount(found.document, minlength=len(rows))
                columns = {"chunk": chunk, "doc_id": rows["doc_id"].tolist()} | {c: getattr(found, c) for c in COUNTS}
                columns |= {"groups_sha256": found.groups_sha256, "pairs": found.pairs, "holders": found.holders}
                yield pd.DataFrame({c: [v] for c, v in columns.items()} | {"links": [pack(steps, found.times)], "lengths": [lengths]})
                chunk += 1

    arrays = "".join(f", {c} array<long>" for c in [*COUNTS, "pairs", "holders", "lengths"])
    aligned = materialize(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .mapInPandas(align, f"chunk long, doc_id array<{kind}>, groups_sha256 array<string>, links binary{arrays}")
    )
    pairs = aligned.select("chunk", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "held"))
    pairs = pairs.select("chunk", "place", "held.pairs", "held.holders")
    counts = pairs.groupBy("pairs").agg(F.sum("holders").alias("count")).withColumn("a", F.shiftright("pairs", 32))
    # One row for each id of the first vocabulary at most.
    best = F.broadcast(counts.groupBy("a").agg(F.max("count").alias("best")))
    ranked = counts.join(best, "a").select("pairs", (2 * F.col("count") + (F.col("count") == F.col("best")).cast("int")).alias("rank"))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("place", "rank"))), lambda x: x["rank"])
    ranks = pairs.join(ranked, "pairs").groupBy("chunk").agg(in_order.alias("ranks"))

    def read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                steps, times = unpack(row.links, 2)
                document = np.repeat(np.arange(len(row.lengths)), row.lengths)
                rank = np.asarray(row.ranks if row.ranks is not None else [], dtype=np.int64)[np.cumsum(steps, dtype=np.int64)]
                total = lambda values: np.bincount(document, values, minlength=len(row.lengths)).astype(np.int64)
                columns = {c: getattr(row, c) for c in ["doc_id", *COUNTS, "groups_sha256"]}
                yield pd.DataFrame(columns | {"n_best": total(times * (rank & 1)), "count_sum": total(times * (rank >> 1))})

    numbers = "".join(f", {c} long" for c in [*COUNTS, "n_best", "count_sum"])
    return (
        aligned.drop("pairs", "holders")
        .join(ranks, "chunk", "left")
        .mapInPandas(read_back, f"doc_id {kind}, groups_sha256 string{numbers}")
    )


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the published byte-level and piece vocabularies (in the folder ``TOKENIZER_DIR``) align on every document."""
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    return align_documents(read_corpus(spark, data_dir, "documents"), *files)
