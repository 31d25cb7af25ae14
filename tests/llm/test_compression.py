"""Vector codes against a plain integer version on small made-up vectors with nulls, ties and repeated rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from orderlens.llm import compression


def plain_codes(rows: list[tuple]) -> tuple[dict, list]:
    """Codes and errors by id, and the codebooks, computed part by part with Python integers."""
    kept = [(i, [math.floor(4096 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = len(kept[0][1]) // 8
    part = lambda v, p: v[p * width : (p + 1) * width]
    gap = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y))
    books = [[part(v, p) for _, v in kept[:16]] for p in range(8)]
    choose = lambda v, p: min(range(len(books[p])), key=lambda e: (gap(part(v, p), books[p][e]), e))
    for _ in range(6):
        chosen = [[choose(v, p) for _, v in kept] for p in range(8)]
        for p in range(8):
            for e in range(len(books[p])):
                members = [part(v, p) for (_, v), c in zip(kept, chosen[p]) if c == e]
                if members:
                    books[p][e] = [sum(column) // len(members) for column in zip(*members)]
    return {(i, tuple(v)): ([choose(v, p) for p in range(8)], sum(gap(part(v, p), books[p][choose(v, p)]) for p in range(8))) for i, v in kept}, books


@pytest.mark.parametrize("count", [0, 5, 120])
def test_codes_equal_the_plain_version(spark, count):
    draw = np.random.default_rng(4)
    rows = [(i, np.round(draw.normal(size=24), 1).tolist()) for i in range(count)]
    rows += [(900, None), (901, [None] * 24), (902, [float("nan")] * 24), (903, [float("-inf")] * 24), (904, [])]
    rows += rows[:3] + ([(None, rows[1][1])] if count else [])
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, error string").repartition(3)
    coded, books = compression.compress_vectors(vectors)
    found = coded.select("vec_id", "codes", "error").collect()
    if not count:
        assert found == [] and books == []
        return
    expected, expected_books = plain_codes(rows)
    assert [book.tolist() for book in books] == expected_books
    by_id = {i: value for (i, _), value in expected.items()}
    assert len(found) == count + 4
    assert all((row.codes, row.error) == by_id[row.vec_id] for row in found)


def test_trie_finds_the_nearest_entries(monkeypatch):
    monkeypatch.setattr(compression, "BREADTH", 7)
    draw = np.random.default_rng(5)
    parts = np.unique(draw.integers(-3, 4, (500, 5)), axis=0)
    entries = draw.integers(-3, 4, (6, 5))
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    nearest, distance = compression.nearest_entries(parts, entries)
    assert (nearest == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
