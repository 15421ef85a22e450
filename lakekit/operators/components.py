"""Connected components of large graphs with few rounds.

Every round hangs the larger neighbours of each node under its least neighbour, then does the same for its
smaller ones. Both steps keep components intact and shorten paths, so the rounds grow far more slowly than the
length of the longest chain. A node's least neighbour comes from an aggregation with map-side combining, so a
node with very many links is no burden for a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.sources.sinks import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    hung = edges.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return hung.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, rounds: list[int] | None = None) -> DataFrame:
    """Component of every node that has a link: columns ``node`` and ``component``, its least node.

    ``edges`` has two columns of one ordered type, the ends of undirected links; links of a node to itself and
    links with a null end are ignored. If ``rounds`` is given, the number of rounds is appended to it.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    edges = stored(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before, n = None, 0
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or not now[0]:
            break
        before, n = now, n + 1
        edges = stored(_small_star(_large_star(edges)), "links")
    if rounds is not None:
        rounds.append(n)
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
