"""Connected components of a graph of any size, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.session import ensure_checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour."""
    around = _both_ways(edges)
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    linked = down.join(least, "a")
    return linked.select(F.col("b").alias("a"), F.col("least").alias("b")) \
        .union(least.select("a", F.col("least").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, itself included.

    ``edges`` has two long columns ``a`` and ``b``; nodes without an edge to
    another node are left out. Both halves of a round are one aggregate and one
    join, so a node with very many links makes no large task, and each round is
    checkpointed. The number of rounds grows with the logarithm of the graph.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    stars = edges.where("a <> b").select("a", "b").distinct().checkpoint()
    before = None
    while True:
        stars = _small_star(_large_star(stars)).where("a <> b").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(stars.select("b", "b").distinct())
