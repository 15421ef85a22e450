"""TRUSTED to REFINED: the star schema.

* ``dim_tempo`` (:func:`dim_time`): distinct film id with release year and month.
* ``dim_filme`` (:func:`dim_movie`): distinct film, title, genre name and popularity reading.
* ``fato_filme_popular`` (:func:`fact_popular`): film readings joined by exact title to credited runtimes.

Both sides of the title join are reduced to distinct keys before the join. The credits side is the largest
table in the lake and one title carries a large share of its rows; after ``distinct`` on
``(title, runtime)`` that title is a handful of rows, and the partial aggregation that removes the repeats
runs map-side, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.functions.typing import parse_int
from lakekit.operators.joins import join_lookup
from lakekit.operators.relational import distinct_rows, filter_not_null, group_max, join_on_title, project_alias
from lakekit.plans.trusted import movie_rows_exist


def dim_time(popular: DataFrame) -> DataFrame:
    """One row per distinct (film id, release year, release month); a NULL date gives NULL parts."""
    return distinct_rows(project_alias(popular, [
        ("id", "id_data"), (F.year("release_date"), "ano_lancamento"), (F.month("release_date"), "mes_lancamento"),
    ]))


def dim_movie(popular: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per distinct (title, genre name, popularity, film id); unknown genre ids give a NULL genre."""
    named = join_lookup(popular.select("title", "popularity", "id", "genre_id"), lookup, "genre_id")
    return distinct_rows(project_alias(named, [
        ("title", "titulo_filme"), ("genre_name", "genero"), ("popularity", "popularidade"), ("id", "id_filme"),
    ]))


def title_runtimes(movies: DataFrame) -> DataFrame:
    """Distinct ``(tituloPrincipal, tempoMinutos)`` of TRUSTED movie rows with a runtime."""
    return (
        movies.select("tituloPrincipal", "tempoMinutos")
        .where(F.col("tempoMinutos").isNotNull() & F.col("tituloPrincipal").isNotNull())
        .distinct()
    )


def title_runtimes_from_credits(credits: DataFrame) -> DataFrame:
    """:func:`title_runtimes` computed straight from landed movie credits, without exploding them.

    Exploding only repeats a credit's title and runtime, so the distinct pairs are those of the credits
    that survive the explode.
    """
    return (
        credits.where(movie_rows_exist())
        .select(F.col("tituloPincipal").alias("tituloPrincipal"), parse_int("tempoMinutos").alias("tempoMinutos"))
        .where(F.col("tempoMinutos").isNotNull())
        .distinct()
    )


def fact_popular(popular: DataFrame, runtimes: DataFrame, runtime: str = "all") -> DataFrame:
    """The popular-film fact.

    ``runtimes`` holds distinct ``(tituloPrincipal, tempoMinutos)`` pairs (see :func:`title_runtimes`). A
    feed reading pairs with every runtime whose title equals its own exactly; films without a matched
    runtime are absent. ``runtime='all'`` keeps a row per distinct reading and runtime; ``runtime='max'``
    keeps the greatest runtime per reading.
    """
    readings = filter_not_null(popular.select("id", "vote_average", "vote_count", "title"), ["title"])
    cols = [("id", "id_data"), ("id", "id_filme"), ("vote_average", "media_votos"), ("vote_count", "contagem_votos")]
    if runtime == "all":
        # Pairs repeat only where a reading carries several titles, so the others need no comparison with each other.
        reading = ["id", "vote_average", "vote_count"]
        titled = readings.groupBy(*reading).agg(F.collect_set("title").alias("titles"))
        facts = [
            project_alias(filter_not_null(join_on_title(titled.where(which).select(*reading, F.explode("titles").alias("title")), runtimes),
                                          ["tempoMinutos"]), [*cols, ("tempoMinutos", "duracao_minutos")])
            for which in (F.size("titles") == 1, F.size("titles") > 1)
        ]
        return facts[0].unionByName(distinct_rows(facts[1]))
    if runtime == "max":
        pairs = filter_not_null(join_on_title(distinct_rows(readings), runtimes), ["tempoMinutos"])
        best = group_max(pairs, ["id", "vote_average", "vote_count"], "tempoMinutos", "duracao_minutos")
        return project_alias(best, [*cols, ("duracao_minutos", "duracao_minutos")])
    raise ValueError(f"runtime must be 'all' or 'max', not {runtime!r}")
