"""Distinct films over any span of days, from figures stored once per day.

A day's figures are sketches of its film ids, in all and by genre and language. Sketches of several days can be
united, and a film that both hold counts once, so blocks of days may overlap: with sketches of all blocks of 1, 2, 4,
8, ... days, any span is the union of two of them. Pages are read only for the daily figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.functions.lineage import path_date
from lakekit.plans.trusted import feed_elements
from lakekit.sources.sinks import stored

_SKETCH_BITS = 14  # standard error of an estimate below 1 percent
_GROUP = ["dimension", "value"]


def daily_figures(pages: DataFrame) -> DataFrame:
    """A sketch of the film ids per ingestion ``day``, ``dimension`` (``all``, ``genre``, ``language``) and ``value``.

    Pages that land late may be added as further rows of their day.
    """
    films = feed_elements(pages, ["source_file"], ["id", "genre_ids", "original_language"]).where("id IS NOT NULL")
    group = lambda dimension, value: F.struct(F.lit(dimension).alias("dimension"), value.cast("string").alias("value"))
    genres = F.transform(F.filter(F.array_distinct(F.coalesce("genre_ids", F.array().cast("array<int>"))), lambda g: g.isNotNull()),
                         lambda g: group("genre", g))
    groups = F.concat(F.array(group("all", F.lit(None)), group("language", F.col("original_language"))), genres)
    rows = films.select(path_date("source_file").alias("day"), "id", F.inline(groups)).where("day IS NOT NULL")
    return rows.groupBy("day", *_GROUP).agg(F.hll_sketch_agg("id", _SKETCH_BITS).alias("sketch"))


def films_in_day_spans(figures: DataFrame) -> DataFrame:
    """Estimated distinct films per span of days and group: ``first_day``, ``last_day``, ``dimension``, ``value``, ``films``.

    A span is any pair of days with figures and covers all days between them.
    """
    spark = figures.sparkSession
    days = [r[0] for r in figures.select("day").distinct().orderBy("day").collect()]  # as many as days have passed
    numbered = spark.createDataFrame(list(enumerate(days)), "at int, day date")
    unite = lambda rows: rows.agg(F.hll_union_agg("sketch").alias("sketch"))
    block = stored(unite(figures.join(F.broadcast(numbered), "day").groupBy("at", *_GROUP)), "day-blocks")
    length, parts = 1, None
    while length <= max(len(days), 1):
        # Spans of ``length`` up to twice as many days: this block begins them, or ends them.
        more = F.explode(F.sequence(F.lit(0), F.lit(length - 1)))
        sides = F.explode(F.array(F.struct(F.col("at").alias("a"), (F.col("at") + length - 1 + F.col("more")).alias("b")),
                                  F.struct((F.col("at") - F.col("more")).alias("a"), (F.col("at") + length - 1).alias("b"))))
        part = block.withColumn("more", more).withColumn("span", sides).select("span.*", *_GROUP, "sketch").where(
            (F.col("a") >= 0) & (F.col("b") < len(days)))
        parts = part if parts is None else parts.unionByName(part)
        starts = F.explode(F.array("at", F.col("at") - length)).alias("at")
        length *= 2
        if length <= len(days):
            block = stored(unite(block.select(starts, *_GROUP, "sketch").where(F.col("at").between(0, len(days) - length)).groupBy("at", *_GROUP)), "day-blocks")
    spans = unite(parts.groupBy("a", "b", *_GROUP))
    named = lambda column, name: F.broadcast(numbered.select(F.col("at").alias(column), F.col("day").alias(name)))
    return spans.join(named("a", "first_day"), "a").join(named("b", "last_day"), "b").select(
        "first_day", "last_day", *_GROUP, F.hll_sketch_estimate("sketch").alias("films"))
