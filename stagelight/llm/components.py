"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagelight.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a, b).

    Returns (node, component) for every node with an edge to another node.
    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node next to it. The
    number of passes grows with the logarithm of the graph's size. Each pass is
    an aggregation and a join on the node, so one with very many neighbours is
    combined before the shuffle and split by adaptive execution after it.
    Edges with a null end and loops are ignored; repeated edges count once.
    """
    edges = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (
            edges.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a != b").distinct()
        )
        edges = materialize(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def forest(n: int, a, b):
    """Edges that join the same of ``n`` nodes as the pairs (a, b), at most one for each node."""
    import numpy as np

    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root = root[root]
        keep = root[a] != root[b]
        a, b = a[keep], b[keep]
    (nodes,) = np.nonzero(root != np.arange(n))
    return nodes, root[nodes]
