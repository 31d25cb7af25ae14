"""Near-duplicate groups against all pairs of small made-up texts, and the similarity estimate against its likelihood."""

from __future__ import annotations

import random

import numpy as np
import pytest

from orderlens.llm import setsketch


def shingles(text: str | None) -> set[str]:
    words = (text or "").encode().lower().split()
    return {b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def expected_groups(rows: list[tuple]) -> list:
    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    return [min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group]


def changed(draw: random.Random, text: str, words: int) -> str:
    parts = text.split()
    for at in draw.sample(range(len(parts)), words):
        parts[at] = f"new{draw.randrange(10**6)}"
    return " ".join(parts)


@pytest.mark.parametrize("piece, sent", [(setsketch.PIECE, setsketch.SENT_ROWS), (1000, 0)])
def test_groups_equal_all_pairs(spark, monkeypatch, piece, sent):
    monkeypatch.setattr(setsketch, "PIECE", piece)
    monkeypatch.setattr(setsketch, "SENT_ROWS", sent)
    draw = random.Random(11)
    text = lambda n: " ".join(f"w{draw.randrange(4000)}" for _ in range(n))
    texts = [text(draw.randint(1, 200)) for _ in range(30)]
    for changes in range(9):
        # Copies around the limit, of which some are only linked through others.
        base = text(150)
        texts += [base, base.upper(), *[changed(draw, base, changes) for _ in range(8)]]
    texts += [None, "", " \n", "one two", "One  Two", "one two three", "z " * 3000, text(6000), "é 😀 " * 30]
    rows = list(enumerate(texts, 5)) + [(None, texts[40]), (7, texts[50])]
    draw.shuffle(rows)
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, key int").repartition(3)
    found = setsketch.group_similar(docs).collect()
    order = lambda values: sorted(values, key=str)
    assert order(map(tuple, found)) == order((i, len(shingles(t)), c if shingles(t) else i) for (i, t), c in zip(rows, expected_groups(rows)))
    assert setsketch.group_similar(docs.limit(0)).count() == 0


def test_similarity_estimate_is_the_likeliest():
    grid = np.linspace(0.001, 0.999, 999)
    for greater, less, size, other in [(10, 12, 100, 100), (0, 30, 80, 100), (40, 40, 300, 310), (5, 0, 120, 100)]:
        u = size / (size + other)
        chances = np.stack([u - (1 - u) * grid, 1 - u - u * grid, grid])
        counts = np.array([greater, less, setsketch.REGISTERS - greater - less])
        with np.errstate(invalid="ignore", divide="ignore"):
            likelihood = np.where((chances > 0).all(axis=0), (counts[:, None] * np.log(chances)).sum(axis=0), -np.inf)
        found = setsketch.likeliest_similarity(np.array([greater]), np.array([less]), size, np.array([other]))[0]
        assert found == pytest.approx(grid[likelihood.argmax()], abs=0.002)


def test_estimate_is_near_the_similarity_and_sketches_merge():
    draw = np.random.default_rng(2)
    for shared in (100, 600, 900):
        common, a, b = (draw.integers(0, 1 << 63, n, dtype=np.uint64) for n in (shared, 1000 - shared, 1000 - shared))
        left, right = np.union1d(common, a), np.union1d(common, b)
        x, y = setsketch.sketch(left), setsketch.sketch(right)
        found = setsketch.likeliest_similarity(np.array([(x > y).sum()]), np.array([(x < y).sum()]), 1000, np.array([1000]))[0]
        assert abs(found - shared / (2000 - shared)) < 0.15
        assert (np.maximum(x, y) == setsketch.sketch(np.union1d(left, right))).all()
