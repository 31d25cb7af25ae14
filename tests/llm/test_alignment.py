"""Token alignment against brute force on small made-up texts with odd characters, nulls and repeated rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from orderlens.llm import alignment
from orderlens.llm.bpe import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    "The quick brown fox, 1234567 unbelievable misalignments!", "The quick brown fox", "", None, " ", "a", "é ▁ x", "½ ﬁ",
    "日本語のテキスト と русский текст 😀😀", "x" * 3000 + "yz" * 900, "<s> </s> <|endoftext|> <0x41>", "tab\tline\r\n\n  end  ",
    "antidisestablishmentarianism " * 120, "0123456789" * 70, "The quick brown fox", "𝔘𝔫𝔦\x00\x7f",
]


def brute_force(texts: list) -> list[tuple]:
    """Every number of the operator, from the ends of the tokens and with all links written out."""
    letters = byte_letters()
    a_side = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    documents = []
    for text in texts:
        spaced = f" {text or ''}".encode()
        a = a_side.encode(f" {text or ''}", add_special_tokens=False).ids
        b = b_side.encode(text or "")
        a_bytes = [bytes(letters[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != spaced or b"".join(b_bytes) != spaced:
            documents.append(([], [], []))
            continue
        ends = lambda parts: [sum(map(len, parts[: k + 1])) for k in range(len(parts))]
        a_ends, b_ends = ends(a_bytes), ends(b_bytes)
        cuts = sorted(set(a_ends) & set(b_ends))
        groups = [([i for i, e in zip(a, a_ends) if lo < e <= hi], [i for i, e in zip(b, b_ends) if lo < e <= hi]) for lo, hi in zip([0, *cuts], cuts)]
        documents.append((a, b, groups))
    links = [Counter((x, y) for left, right in groups for x in left for y in right) for _, _, groups in documents]
    count = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    rows = []
    for (a, b, groups), found in zip(documents, links):
        described = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((
            len(a), len(b), len(groups), found.total(), hashlib.sha256(described.encode()).hexdigest() if groups else "",
            sum(n for (x, y), n in found.items() if count[x, y] == best[x]), sum(n * count[pair] for pair, n in found.items()),
        ))
    return rows


@pytest.mark.parametrize("chunk", [1, alignment.CHUNK])
def test_alignment_equals_brute_force(spark, chunk):
    docs = spark.createDataFrame([(i if i % 5 else None, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, chunk long")
    files = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    order = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    found = alignment.align_documents(docs, *files, chunk).select("doc_id", *order).collect()
    expected = [(i if i % 5 else None, *row) for i, row in enumerate(brute_force(TEXTS))]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert alignment.align_documents(docs.limit(0), *files).count() == 0
