"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it."""
    both = edges.union(edges.select("root", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("node"), "root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    ends = edges.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
    return ends.where("node != root").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Every linked node with the least node it can reach (``node``, ``root``); the least nodes have no row.

    ``edges`` holds ``node`` and a smaller ``root`` as numbers.  Stars are
    merged until none changes; each round is written to the shared checkpoint
    folder and the driver sees only a checksum.
    """
    seen = None
    while True:
        edges = materialize(edges)
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges
        seen = state
        edges = _small_star(_large_star(edges))
