"""What the exact title join between films and credits loses, and which titles were only misspelt.

Titles within a few edits of each other are found without comparing all pairs. If a title is cut into one segment
more than there are edits, one segment is untouched, and it stands in the other title at most that many places
further on or back. Titles are therefore joined on equal segments, and only those pairs have their distance taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.plans.trusted import feed_elements
from lakekit.plans.trusted_sql import int_rule

MOST_EDITS = 2
_CHARACTERS_AN_EDIT = 5


def _plain(title: str) -> Column:
    return F.lower(F.regexp_replace(title, r"(?U)^\s+|\s+$", ""))


def _segment(text: Column, length: Column, edits: Column, i: Column, shift: Column) -> Column:
    """Segment ``i`` of a text of ``length`` cut for a number of edits, looked up ``shift`` places further on."""
    begin, end = F.floor(i * length / (edits + 1)), F.floor((i + 1) * length / (edits + 1))
    part = F.substring(text, (begin + shift + 1).cast("int"), (end - begin).cast("int"))
    return F.when(begin + shift >= 0, F.struct(edits.alias("edits"), length.alias("length"), i.alias("i"), part.alias("part")))


def misspelt_title_links(titles: DataFrame, credited: DataFrame) -> DataFrame:
    """For each title without an exact match, the credited titles that it most likely means.

    ``titles`` has ``title``, ``credited`` has ``credited_title``; repeats and nulls count for nothing. Compared without
    outer white space and in lower case, they may differ in at most two characters and one in five; of the nearest
    ones each gives a row with its ``distance``.
    """
    credited = credited.where("credited_title IS NOT NULL").distinct()
    titles = titles.where("title IS NOT NULL").distinct().join(credited, F.col("title") == F.col("credited_title"), "left_anti")
    a = titles.withColumn("a", _plain("title")).withColumn("n", F.char_length("a"))
    a = a.withColumn("k", F.least(F.lit(MOST_EDITS), F.floor(F.col("n") / _CHARACTERS_AN_EDIT)).cast("int"))
    b = credited.withColumn("b", _plain("credited_title")).withColumn("m", F.char_length("b"))

    k, around = F.col("k"), F.sequence(-F.col("k"), F.col("k"))
    looked_up = F.flatten(F.transform(around, lambda more: F.flatten(F.transform(F.sequence(F.lit(0), k), lambda i: F.transform(
        around, lambda shift: _segment(F.col("a"), F.col("n") + more, k, i, shift))))))
    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(MOST_EDITS)), lambda edits: F.transform(
        F.sequence(F.lit(0), edits), lambda i: _segment(F.col("b"), F.col("m"), edits, i, F.lit(0)))))
    pairs = a.select("title", "a", "k", F.explode(F.array_distinct(looked_up)).alias("key")).join(
        b.select("credited_title", "b", F.explode(kept).alias("key")), "key").select("title", "a", "k", "credited_title", "b").distinct()
    near = pairs.withColumn("distance", F.levenshtein("a", "b", MOST_EDITS)).where((F.col("distance") >= 0) & (F.col("distance") <= F.col("k")))
    nearest = F.min("distance").over(Window.partitionBy("title"))
    return near.withColumn("nearest", nearest).where("distance = nearest").select("title", "credited_title", "distance")


def film_loss_report(pages: DataFrame, credited: DataFrame) -> DataFrame:
    """Per popular film, the step at which it is lost on the way to the dashboard: ``id``, ``stage``, ``entries``, ``popularity``.

    ``credited`` has a row per credited title with its ``runtime``. ``stage`` is ``no_genre``, ``no_title_match``,
    ``no_runtime`` or ``kept``.
    """
    films = feed_elements(pages, ["source_file"], ["id", "title", "genre_ids", "popularity"]).where("id IS NOT NULL")
    # One row per film and title, so that hot films and titles are small before they meet.
    listed = films.groupBy("id", "title").agg(
        F.count(F.lit(1)).alias("entries"), F.max("popularity").alias("popularity"), F.max(F.coalesce(F.size("genre_ids") > 0, F.lit(False))).alias("named"))
    runtimes = credited.groupBy(F.col("title").alias("credited_title")).agg(F.max(F.col("runtime").isNotNull()).alias("timed"))
    met = listed.join(runtimes, F.col("named") & (F.col("title") == F.col("credited_title")), "left").groupBy("id").agg(
        F.sum("entries").alias("entries"), F.max("popularity").alias("popularity"), F.max("named").alias("named"), F.max("timed").alias("timed"))
    stage = (F.when(~F.col("named"), "no_genre").when(F.col("timed").isNull(), "no_title_match")
             .when(~F.col("timed"), "no_runtime").otherwise("kept"))
    return met.select("id", stage.alias("stage"), "entries", "popularity")


FILM_LOSS_REPORT = f"""
WITH e AS (SELECT unnest(results) AS f FROM popular_pages),
films AS (SELECT f.id AS id, count(*) AS entries, max(f.popularity) AS popularity FROM e WHERE f.id IS NOT NULL GROUP BY 1),
named AS (SELECT DISTINCT f.id AS id, f.title AS title FROM e WHERE len(f.genre_ids) > 0),
credited AS (
  SELECT tituloPincipal AS title, bool_or({int_rule('tempoMinutos')} IS NOT NULL) AS timed FROM movie_credits
  WHERE genero IS NOT NULL AND generoArtista IS NOT NULL AND profissao IS NOT NULL AND titulosMaisConhecidos IS NOT NULL GROUP BY 1)
SELECT films.id, CASE WHEN count(named.id) = 0 THEN 'no_genre' WHEN count(credited.title) = 0 THEN 'no_title_match'
                      WHEN NOT bool_or(credited.timed) THEN 'no_runtime' ELSE 'kept' END AS stage,
       any_value(entries) AS entries, any_value(popularity) AS popularity
FROM films LEFT JOIN named ON named.id = films.id LEFT JOIN credited ON credited.title = named.title
GROUP BY films.id
"""
