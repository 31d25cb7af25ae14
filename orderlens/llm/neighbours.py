"""Approximate nearest neighbours by navigable small-world graphs.

The vectors are dealt into shards.  Each shard is a hierarchy of graphs, kept
as flat neighbour arrays: a search descends through the sparse upper
levels and then explores the lowest one.  The best of all shards are merged.
The queries of a block take every step together, as operations on arrays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import read_corpus
from orderlens.session import materialize

#: Vectors of a shard (at most) and queries of a block, both on average.
SHARD = 8192
BLOCK = 1024
#: Links of a node on the upper levels (twice as many on the lowest), and candidates kept while building and searching.
LINKS = 16
CANDIDATES = 64
SEARCH_WIDTH = 160
#: Points whose links a query looks at in one step, and queries or points that are handled together.
STEP = 8
PART = 128


def explore(points: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` points found nearest to each query on one level, and how near they are; the nearest may stand anywhere.

    All queries take their steps together.  In a step each one looks at the links of its ``STEP`` nearest points not looked at yet.
    """
    n, step, rows = len(points), min(STEP, width), np.arange(len(queries))
    points, links = np.vstack([points, np.zeros_like(points[:1])]), np.vstack([links, np.full_like(links[:1], -1)])
    seen, place = np.zeros(len(queries) * (n + 1), dtype=bool), np.zeros(len(queries) * (n + 1), dtype=np.int32)
    first = rows * (n + 1)
    seen[first + n] = seen[first + starts] = True
    near, nodes = np.full((len(queries), width), -np.inf, np.float32), np.full((len(queries), width), n)
    near[:, 0], nodes[:, 0] = np.einsum("ij,ij->i", points[starts], queries), starts
    ahead, found_near, found = near.copy(), near.copy(), nodes.copy()
    while len(rows):
        picked = np.argpartition(ahead, width - step, axis=1)[:, width - step :]
        there = np.take_along_axis(ahead, picked, 1) > -np.inf
        going = there.any(axis=1)
        if not going.all():
            found_near[rows[~going]], found[rows[~going]] = near[~going], nodes[~going]
            rows, first, queries, near, nodes, ahead, picked, there = (x[going] for x in (rows, first, queries, near, nodes, ahead, picked, there))
            if not len(rows):
                break
        around = links[np.where(there, np.take_along_axis(nodes, picked, 1), n)].reshape(len(rows), -1)
        np.put_along_axis(ahead, picked, -np.inf, 1)
        spots = (first[:, None] + np.where(around < 0, n, around)).ravel()
        new = np.flatnonzero(~seen[spots])
        place[spots[new]] = new  # of a point that is linked twice, one place stays
        new = new[place[spots[new]] == new]
        seen[spots[new]] = True
        row, other = new // around.shape[1], around.ravel()[new]
        score = np.einsum("ij,ij->i", points[other], queries[row])
        better = score > near.min(axis=1)[row]
        row, other, score = row[better], other[better], score[better]
        counts = np.bincount(row, minlength=len(rows))
        if more := counts.max():
            column = width + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            room = np.full((len(rows), more), -np.inf, np.float32)
            near, ahead, nodes = np.hstack([near, room]), np.hstack([ahead, room]), np.hstack([nodes, np.full(room.shape, n)])
            near[row, column], ahead[row, column], nodes[row, column] = score, score, other
            best = np.argpartition(near, more, axis=1)[:, more:]
            near, ahead, nodes = (np.take_along_axis(x, best, 1) for x in (near, ahead, nodes))
    return found_near, found


def spread_out(points: np.ndarray, rows: np.ndarray, nodes: np.ndarray, most: int) -> np.ndarray:
    """For each of the ``rows`` up to ``most`` of its ``nodes``, nearest first, skipping those that lie nearer to one already taken.

    ``nodes`` may repeat; -1 marks free places.
    """
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1
    near = np.where(nodes < 0, -np.inf, np.einsum("ijk,ik->ij", points[nodes], points[rows]))
    order = np.argsort(-near, axis=1)[:, :CANDIDATES]
    nodes, near = np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
    between = points[nodes] @ points[nodes].transpose(0, 2, 1)
    out = np.full((len(nodes), most), -1, np.int32)
    closest, taken = np.full(nodes.shape, -np.inf, np.float32), np.zeros(len(nodes), dtype=int)
    for i in range(nodes.shape[1]):
        wanted = np.flatnonzero((closest[:, i] < near[:, i]) & (taken < most))
        out[wanted, taken[wanted]] = nodes[wanted, i]
        taken[wanted] += 1
        closest[wanted] = np.maximum(closest[wanted], between[wanted, i])
    return out


def link_points(points: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` links of each point, both ways, and three more that make a tree of all points; -1 marks free places.

    A point is linked to the nearest of all and to the nearest of the first quarter, sixteenth and so on:
    these are the far links that it would have if the points were inserted one after another.
    """
    n = len(points)
    sizes = [n]
    while sizes[-1] > 4 * LINKS:
        sizes.append(sizes[-1] // 4)
    parts = [np.arange(at, min(at + PART, n)) for at in range(0, n, PART)]

    def nearest(rows: np.ndarray) -> np.ndarray:
        near = points[rows] @ points.T
        near[np.arange(len(rows)), rows] = -np.inf
        counts = [min(size, LINKS // 2 if size < n else CANDIDATES) for size in sizes]
        found = np.hstack([near[:, :size].argpartition(size - count, axis=1)[:, size - count :] for size, count in zip(sizes, counts)])
        return np.where(found == rows[:, None], -1, found)

    ahead = np.vstack([spread_out(points, rows, nearest(rows), LINKS) for rows in parts])
    source, column = np.nonzero(ahead >= 0)
    target = ahead[source, column]
    order = np.lexsort((-np.einsum("ij,ij->i", points[source], points[target]), target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.full((n, CANDIDATES), -1)
    kept = np.flatnonzero(place < CANDIDATES)
    back[target[kept], place[kept]] = source[kept]
    both = np.hstack([ahead, back])
    node = np.arange(n)[:, None]
    tree = np.hstack([(node - 1) // 2, 2 * node + 1, 2 * node + 2])
    return np.hstack([np.vstack([spread_out(points, rows, both[rows], most) for rows in parts]), np.where(tree < n, tree, -1)]).astype(np.int32)


def build_graph(points: np.ndarray) -> list[np.ndarray]:
    """The links of all levels, lowest first.  A level holds the first rows of ``points``, one in ``LINKS`` of the level below."""
    graph = [link_points(points, 2 * LINKS)]
    while len(graph[-1]) > LINKS:
        graph.append(link_points(points[: len(graph[-1]) // LINKS], LINKS))
    return graph


def on_sphere(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more coordinate that gives all length 1; the order of their inner products with a query stays."""
    squares = (vectors**2).sum(axis=1)
    longest = squares.max()
    return np.hstack([vectors / np.sqrt(longest), np.sqrt(np.maximum(1 - squares / longest, 0))[:, None]]).astype(np.float32)


def search_graph(points: np.ndarray, graph: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """For each query the rows of the points found to have the largest inner product with it; free places hold the number of points."""
    starts = np.zeros(len(queries), dtype=int)
    for links in graph[:0:-1]:
        near, nodes = explore(points[: len(links)], links, queries, starts, STEP)
        starts = nodes[np.arange(len(queries)), near.argmax(axis=1)]
    return explore(points, graph[0], queries, starts, SEARCH_WIDTH)[1]


def stack(vectors: Sequence[np.ndarray], width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are filled up with zeros, longer ones are cut."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector[:width]
    return out


def usable_vectors(df: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is not null, empty or zero and holds finite numbers only."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return df.where("vec_id IS NOT NULL").where(finite & F.exists("embedding", lambda x: x != 0))


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """One row for each shard: its distinct vectors, the least ``k`` + 1 ids of each, and the graph.

    ``vectors`` has ``vec_id`` and ``embedding``, both usable.  Equal vectors are one node.
    """
    ranked = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = materialize(
        vectors.select("vec_id", "embedding")
        .distinct()
        .withColumn("place", F.row_number().over(ranked))
        .where(F.col("place") <= k + 1)
        .groupBy("embedding")
        .agg(F.collect_list("vec_id").alias("ids"))
    )
    shards = max(1, -(-nodes.count() // SHARD))

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        vectors = stack(shard["embedding"], shard["embedding"].map(len).max())
        longest_first = np.argsort(-(vectors**2).sum(axis=1), kind="stable")  # upper levels and far links then lead to them
        vectors = vectors[longest_first]
        graph = build_graph(on_sphere(vectors))
        return pd.DataFrame({
            "vectors": [vectors.tobytes()],
            "ids": [shard["ids"].iloc[longest_first].tolist()],
            "levels": [[links.tobytes() for links in graph]],
        })

    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)))
    return materialize(dealt.groupBy("shard").applyInPandas(build, "vectors binary, ids array<array<long>>, levels array<binary>"))


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest found for each query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Nearness is the inner product in double precision, ties go to the smaller
    id, and a query does not find its own id.  Every block of queries meets every shard.
    """
    blocks = max(1, round(queries.count() / BLOCK))
    dealt = (
        queries.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
        .repartition(blocks, "block")
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield from search_shard(row)

    def search_shard(row: tuple) -> Iterator[pd.DataFrame]:
        vectors = np.frombuffer(row.vectors).reshape(len(row.ids), -1)
        points = on_sphere(vectors)
        graph = [np.frombuffer(level, np.int32).reshape(-1, 3 + LINKS * (1 + (i == 0))) for i, level in enumerate(row.levels)]
        for at in range(0, len(row.queries), PART):
            ids = np.array([query["vec_id"] for query in row.queries[at : at + PART]])
            wide = stack([query["embedding"] for query in row.queries[at : at + PART]], vectors.shape[1])
            length = np.maximum(np.sqrt((wide**2).sum(axis=1, keepdims=True)), np.finfo(float).tiny)
            nodes = search_graph(points, graph, np.hstack([wide / length, np.zeros_like(length)]).astype(np.float32))
            there = nodes < len(vectors)
            scores = np.einsum("ijk,ik->ij", vectors[np.where(there, nodes, 0)], wide)
            scores[~there] = -np.inf
            if nodes.shape[1] > k:  # every node has an id, and one of them at most is the query's own
                there &= scores >= -np.partition(-scores, k, axis=1)[:, k : k + 1]
            query, column = np.nonzero(there)
            found = pd.DataFrame({"query_id": ids[query], "vec_id": [row.ids[i] for i in nodes[there]], "score": scores[there]}).explode("vec_id")
            found = found[found["vec_id"] != found["query_id"]].astype({"vec_id": "int64"})
            yield found.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id").head(k)

    pairs = index.crossJoin(dealt)
    found = pairs.repartition(F.xxhash64("block", F.hash("vectors"))).mapInPandas(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = usable_vectors(read_corpus(spark, data_dir, "embeddings")).select("vec_id", "embedding")
    return search_index(build_index(vectors, 20), vectors.where("vec_id % 20 = 0").distinct(), 20)
