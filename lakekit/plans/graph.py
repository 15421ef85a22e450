"""Graph jobs over the credit rows, as iterated DataFrame joins and aggregations.

* :func:`costar_components`: connected components of the co-credit graph (artists linked when credited on
  the same title).
* :func:`artist_hops_from_title`: fewest co-credit links from a title's cast to every reachable artist.
* :func:`title_link_rank`: PageRank over the links from credited titles to the cast's known-for titles.

The co-credit graph is never materialised as artist pairs: a title with a huge archive cast would give a
quadratic number of them. Instead the jobs walk the bipartite artist-title graph, whose size is the number
of distinct credits, and each step is a join plus a ``min``/``sum`` aggregation with map-side combining.
Iterations cut their lineage with reliable checkpoints in ``spark.checkpoint.dir``, so a lost executor
recomputes at most a few steps.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.functions.typing import split_list, without_empty
from lakekit.operators.components import connected_components
from lakekit.plans.credits import artist_columns
from lakekit.sources.sinks import shared_dir


def _checkpointed(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def artist_title_edges(credits: DataFrame) -> DataFrame:
    """Distinct (artist, title id) credits; ``artist`` is a struct of exact name and typed birth year."""
    return credits.select(F.struct(*artist_columns()).alias("artist"), "id").distinct()


def costar_components(credits: DataFrame) -> DataFrame:
    """Per artist: the least artist of its co-credit component (by name, then birth year with NULL first)
    and the component size.

    Every artist is linked to one artist of each of its titles, which keeps the links as few as the credits. The
    links carry 64-bit hashes of the artists, which are cheaper to compare than their names.
    """
    edges = _checkpointed(artist_title_edges(credits).withColumn("node", F.xxhash64("artist")))
    leads = edges.groupBy("id").agg(F.min("node").alias("lead"))
    linked = connected_components(edges.join(leads, "id").select("node", "lead"))
    artists = edges.select("artist", "node").distinct().join(linked, "node", "left").select(
        "artist", F.coalesce("component", "node").alias("component"))
    least = artists.groupBy("component").agg(F.min("artist").alias("label"))
    labels = artists.join(least, "component").select("artist", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("artist.nomeArtista").alias("nomeArtista"),
        F.col("artist.birth_year").alias("birth_year"),
        F.col("label.nomeArtista").alias("component_name"),
        F.col("label.birth_year").alias("component_birth"),
        "component_size",
    )


def busiest_title(credits: DataFrame) -> str | None:
    """The title id with the most credit rows, ties by smallest id (one value returned to the driver)."""
    best = credits.groupBy("id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc("id")).limit(1).collect()
    return best[0]["id"] if best else None


def artist_hops_from_title(credits: DataFrame, source_id: str | None = None) -> DataFrame:
    """Breadth-first search over co-credits from the cast of ``source_id`` (default: the busiest title)."""
    spark = credits.sparkSession
    if source_id is None:
        source_id = busiest_title(credits)
    edges = _checkpointed(artist_title_edges(credits))
    frontier = edges.where(F.col("id") == F.lit(source_id)).select("artist").distinct()
    visited = _checkpointed(frontier.withColumn("hops", F.lit(0)))
    frontier = visited.select("artist")
    titles_seen = spark.createDataFrame([], "id string")
    # Each hop visits new artists only, so the search ends after at most one hop per reachable artist.
    for hop in itertools.count(1):
        titles = edges.join(frontier, "artist").select("id").distinct().join(titles_seen, "id", "left_anti")
        titles = _checkpointed(titles)
        titles_seen = titles_seen.unionByName(titles)
        reached = edges.join(titles, "id").select("artist").distinct().join(visited.select("artist"), "artist", "left_anti")
        reached = _checkpointed(reached)
        if reached.limit(1).count() == 0:
            break
        visited = _checkpointed(visited.unionByName(reached.withColumn("hops", F.lit(hop))))
        frontier = reached
    return visited.select(
        F.col("artist.nomeArtista").alias("nomeArtista"), F.col("artist.birth_year").alias("birth_year"),
        F.col("hops").cast("int"),
    )


def links_in_place(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``targets`` of every linking ``number``, cached so that joining them with ranks moves only the ranks.

    They are lists of numbers, those of a busy title in several.
    """
    partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod("to", F.ceil(F.col("outdeg") / 1000)).alias("part")
    grouped = (
        links.join(nodes.select(F.col("node").alias("dst"), F.col("number").alias("to")), "dst")
        .join(nodes.select(F.col("node").alias("src"), "number", "outdeg"), "src")
        .groupBy("number", "outdeg", part).agg(F.collect_list("to").alias("targets")).select("number", "outdeg", "targets")
    )
    # A checkpoint alone forgets how its rows are partitioned.
    return _checkpointed(grouped).repartition(partitions, "number").persist()


def title_link_rank(credits: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """PageRank of titles over the links from each credited id to its known-for items.

    Repeated links count once, self-links are dropped, and the rank of nodes without out-links is spread
    evenly over all nodes. Power iteration stops when no rank moves by more than ``tolerance`` relative.
    """
    links = credits.select(
        F.col("id").alias("src"), F.explode(without_empty(split_list("titulosMaisConhecidos"))).alias("dst")
    ).where(F.col("dst") != F.col("src")).distinct()
    links = _checkpointed(links)
    nodes = credits.select(F.col("id").alias("node")).union(links.select(F.col("dst").alias("node"))).distinct()
    nodes = _checkpointed(nodes).withColumn("number", F.monotonically_increasing_id())
    outdeg = links.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("outdeg"))
    nodes = _checkpointed(nodes.join(outdeg, "node", "left").fillna(0, ["outdeg"]))
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("title_id"), F.lit(None).cast("double").alias("rank"))
    weighted = links_in_place(links, nodes)
    ranks = _checkpointed(nodes.select("number", "outdeg", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where(F.col("outdeg") == 0).agg(F.sum("rank")).first()[0] or 0.0
    while True:  # each step shrinks the error by the damping factor or more
        contrib = weighted.join(ranks.select("number", "rank"), "number").select(
            F.explode("targets").alias("number"), (F.col("rank") / F.col("outdeg")).alias("share")
        ).groupBy("number").agg(F.sum("share").alias("c"))
        base = (1.0 - damping) / n + damping * dangling / n
        step = ranks.join(contrib, "number", "left").select(
            "number", "outdeg", F.col("rank").alias("old"),
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"),
        )
        step = _checkpointed(step)
        stats = step.agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("moved"),
            F.sum(F.when(F.col("outdeg") == 0, F.col("rank"))).alias("dangling"),
        ).first()
        ranks = step.select("number", "outdeg", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["moved"] is None or stats["moved"] < tolerance:
            break
    weighted.unpersist()
    return nodes.join(ranks.select("number", "rank"), "number").select(F.col("node").alias("title_id"), "rank")
