"""Genre names as they were when a film was read, so that a later renaming does not rewrite history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.operators.asof import join_as_of
from lakekit.plans.trusted import feed_elements


def film_genres_as_known(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """Per film, genre id and name: number of readings, the first and the last.

    A reading takes the name from the latest genre document that had landed by then (of documents landed at one
    instant, the one with the greatest path). The name is null if that document lacks the id or none had landed.
    An id listed twice in a document has its greatest name.
    """
    documents = documents.groupBy("fetched_at").agg(F.max_by(F.struct("source_file", "genres"), "source_file").alias("d"))
    documents = documents.select("fetched_at", "d.source_file", "d.genres")
    times = join_as_of(pages.select("fetched_at").distinct(), documents.select("fetched_at", "source_file"), "fetched_at", "fetched_at")
    known_by = times.select(F.col("fetched_at").alias("_at"), F.col("version.source_file").alias("document"))

    films = feed_elements(pages, ["fetched_at"], ["id", "genre_ids"])
    readings = films.select("id", "fetched_at", F.explode("genre_ids").alias("genre_id")).groupBy("id", "genre_id", "fetched_at").count()
    readings = readings.join(known_by, F.col("fetched_at").eqNullSafe(F.col("_at"))).groupBy("id", "genre_id", "document").agg(
        F.sum("count").alias("n"), F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    names = documents.select(F.col("source_file").alias("document"), F.explode("genres").alias("g")).groupBy(
        "document", F.col("g.id").alias("genre_id")).agg(F.max("g.name").alias("genre_name"))
    return readings.join(names, ["document", "genre_id"], "left").groupBy("id", "genre_id", "genre_name").agg(
        F.sum("n").alias("readings"), F.min("first").alias("first_read"), F.max("last").alias("last_read"))


FILM_GENRES_AS_KNOWN = """
WITH elements AS (SELECT fetched_at, unnest(results) AS e FROM popular_pages),
r AS (SELECT e.id AS id, unnest(e.genre_ids) AS genre_id, fetched_at FROM elements),
times AS (SELECT DISTINCT fetched_at FROM popular_pages),
known AS (
  SELECT t.fetched_at, arg_max(g.source_file, (g.fetched_at, g.source_file)) AS document
  FROM times t LEFT JOIN genre_lists g ON g.fetched_at <= t.fetched_at GROUP BY t.fetched_at),
names AS (
  SELECT source_file, g.id AS genre_id, max(g.name) AS genre_name
  FROM (SELECT DISTINCT source_file, unnest(genres) AS g FROM genre_lists) GROUP BY ALL)
SELECT r.id, r.genre_id, n.genre_name, count(*) AS readings,
       timezone('UTC', min(r.fetched_at)) AS first_read, timezone('UTC', max(r.fetched_at)) AS last_read
FROM r JOIN known k ON k.fetched_at = r.fetched_at
LEFT JOIN names n ON n.source_file = k.document AND n.genre_id = r.genre_id
GROUP BY r.id, r.genre_id, n.genre_name
"""
