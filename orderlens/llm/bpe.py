"""Byte-level BPE encoding and decoding with a published vocabulary.

A word's bytes form a doubly linked list of symbols.  A priority queue holds
the rank of every mergeable neighbour pair; the best is merged first and
entries that a merge has made stale are skipped when they surface.  Decoding
concatenates the bytes of the vocabulary strings.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_corpus, with_places

#: How byte-level vocabularies cut a text into words.
WORDS = regex.compile(r" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
#: Words whose ids a process remembers, and the longest such word.
REMEMBERED = 250_000
LONGEST_REMEMBERED = 32


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary, with the byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the letters from 256 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes texts by the vocabulary of a ``tokenizers`` JSON file.

    Special tokens found in a text become their own ids.  Ids are packed as
    little-endian unsigned 32-bit integers.
    """

    def __init__(self, spec: dict):
        letters = byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        ids = {spell(token): i for token, i in spec["model"]["vocab"].items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        spelled = [(spell(left), spell(right)) for left, right in pairs]
        self.pairs = [(ids[left], ids[right]) for left, right in spelled]
        self.merged = [ids[left + right] for left, right in spelled]
        self.ranks = {pair: rank for rank, pair in enumerate(self.pairs)}
        self.letters = [ids.get(bytes([b])) for b in range(256)]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        strings = {i: s for s, i in ids.items()} | {i: s.encode() for s, i in self.special.items()}
        self.strings = np.array([strings.get(i, b"") for i in range(max(strings) + 1)], dtype=object)
        longest_first = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(longest_first)})") if longest_first else None
        self.known: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word.

        A queue entry is a rank and a place in one number, so that the leftmost pair of the best rank comes first.
        """
        symbols = [self.letters[b] for b in word]
        n, ranks = len(symbols), self.ranks
        places = n + 1
        queue = [ranks[pair] * places + i for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        if not queue:
            return symbols
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        symbols.append(None)
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), places)
            j = after[i] if symbols[i] is not None else n
            if (symbols[i], symbols[j]) != self.pairs[rank]:
                continue
            symbols[i], symbols[j] = self.merged[rank], None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                pair = symbols[i], symbols[k]
                if pair in ranks:
                    heapq.heappush(queue, ranks[pair] * places + i)
            if i:
                k = before[i]
                pair = symbols[k], symbols[i]
                if pair in ranks:
                    heapq.heappush(queue, ranks[pair] * places + k)
        return [s for s in symbols if s is not None]

    def encode_word(self, word: str) -> bytes:
        ids = self.merge(word.encode("utf-8"))
        packed = pack(f"<{len(ids)}I", *ids)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        known, parts = self.known, []
        for piece in self.cut.split(text) if self.cut else [text]:
            if piece in self.special:
                parts.append(pack("<I", self.special[piece]))
            else:
                parts += [known.get(word) or self.encode_word(word) for word in WORDS.findall(piece)]
        return b"".join(parts)

    def decode(self, packed: bytes) -> str:
        return b"".join(self.strings[np.frombuffer(packed, "<u4")].tolist()).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def load_codec(name: str) -> BytePairCodec:
    """The codec of a vocabulary file that the session has distributed, built once in a process."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return BytePairCodec(json.load(file))


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``ids``, the packed token ids of ``text`` (null text: none)."""
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = load_codec(name)
        for batch in texts:
            yield batch.map(codec.encode)

    return docs.withColumn("ids", encode(F.coalesce("text", F.lit(""))))


def recode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``coded``: the packed token ``ids`` of ``text`` (null text: none) and the text ``decoded`` from them.

    Both ways are gone in one step, so that a task holds the vocabulary once.
    Bytes that are no UTF-8 are decoded as U+FFFD.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    @F.pandas_udf("ids binary, decoded string")
    def recode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = load_codec(name)
        for batch in texts:
            ids = batch.map(codec.encode)
            yield pd.DataFrame({"ids": ids, "decoded": ids.map(codec.decode)})

    return docs.withColumn("coded", recode(F.coalesce("text", F.lit(""))))


def published_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return recode_texts(docs, published_vocabulary()).select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("coded.decoded", "utf-8"), 256).alias("decoded_sha256"),
    )


def tokenized_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the order of ``docs``, with their token ids, the number of these and their ``place`` in that order.

    Columns of the names ``ids``, ``n_tokens`` and ``place`` are replaced.
    """
    ordered = with_places(docs, "place").orderBy("place").drop("ids")
    coded = encode_texts(ordered, published_vocabulary())
    return coded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
