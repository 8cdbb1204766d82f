"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint


def _edge_digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, max_steps: int = 100) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), the component being its smallest node.

    Alternates two star steps: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows. Components become stars around their smallest
    node in a number of steps that grows with the logarithm of their size. Minima are
    summed up before they are shuffled, so a node with very many neighbours is no hot
    task, and each step is checkpointed. Loops, repeated edges and an empty graph are fine.
    """
    edges = checkpoint(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    )
    before = _edge_digest(edges)
    for _ in range(max_steps):
        if before[0] == 0:
            break
        # Large star: neighbours above a node link to the smallest node around it.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Small star: a node and those below it link to the smallest of them.
        large = large.where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = checkpoint(small.union(least.select("a", F.col("m").alias("b"))).distinct())
        after = _edge_digest(edges)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {max_steps} steps")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
