"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.session import written


def connected(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """node and component (the smallest node reachable, itself included) for every node of
    an edge between two different, non-null nodes; direction and repeats don't matter.

    Each round merges every node into its first neighbour, if that comes before it, and then
    into the node that this one is merged into. Only edges between different merged nodes
    go on to the next round, so later rounds have ever less to do. Nodes are ordered by
    their hash: a long chain of rising numbers would lose only two nodes a round. Rounds go
    on until no edge is left. Needs a checkpoint folder."""
    def between(pairs: DataFrame, a: str, b: str) -> DataFrame:
        return written(pairs.filter(F.col(a) != F.col(b)).select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).distinct(), "links")

    ordered = edges.select(*(F.struct(F.xxhash64(c).alias("place"), F.col(c).alias("node")).alias(end) for c, end in ((a, "a"), (b, "b"))))
    links, rounds = between(ordered.filter("a.node is not null and b.node is not null"), "a", "b"), []
    while not rounds or not links.isEmpty():
        ends = links.select(F.col("low").alias("node"), F.col("low").alias("first")).union(links.select("high", "low"))
        into = ends.groupBy("node").agg(F.min("first").alias("via"))
        merged = written(into.join(into.select(F.col("node").alias("via"), F.col("via").alias("root")), "via").select("node", "root"), "merged")
        rounds.append(merged)
        links = between(links.join(merged.toDF("low", "a"), "low").join(merged.toDF("high", "b"), "high"), "a", "b")
    found = rounds.pop()
    while rounds:
        later = found.toDF("root", "last")
        found = rounds.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    found = written(found.select("node.node", "root"), "roots")
    return written(found.join(found.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component"), "components")
