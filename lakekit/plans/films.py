"""The ``films`` view and the dashboard questions asked of it.

Joining ``dim_filme`` straight to the fact counts a film once per genre, reading and runtime. Every question
here therefore reads one view with **one row per film present in the fact**:

* ``popularity``: the greatest reading; ``title``: the greatest title among rows with that popularity;
* ``genres``: the distinct non-NULL genre names, sorted by code point;
* ``votes`` and ``rating``: the fact row with the greatest ``(contagem_votos, media_votos)``;
* ``runtime``: the greatest matched runtime;
* ``year`` and ``month``: the greatest release ``(year, month)`` pair, NULL only when every date is NULL.

The three inputs are each reduced to one row per film id by partial aggregation and then joined on that id,
so the joins see at most one row per key on every side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.operators.joins import join_lookup
from lakekit.operators.ranking import top_k
from lakekit.plans.star import fact_popular

# Genres the reports single out, matched exactly (case and spaces count).
FOCUS_GENRES = ("Drama", "Romance")


def films_view(dim_movie: DataFrame, dim_time: DataFrame, fact: DataFrame) -> DataFrame:
    movie = dim_movie.groupBy(F.col("id_filme").alias("id")).agg(
        F.max(F.struct("popularidade", "titulo_filme")).alias("best"),
        F.array_sort(F.collect_set("genero")).alias("genres"),
    )
    reading = fact.groupBy(F.col("id_filme").alias("id")).agg(
        F.max(F.struct("contagem_votos", "media_votos")).alias("reading"),
        F.max("duracao_minutos").alias("runtime"),
    )
    period = dim_time.groupBy(F.col("id_data").alias("id")).agg(
        F.max(F.struct("ano_lancamento", "mes_lancamento")).alias("period")
    )
    return (
        reading.join(movie, "id", "left")
        .join(period, "id", "left")
        .select(
            F.col("id").cast("int").alias("id"),
            F.col("best.titulo_filme").alias("title"),
            F.coalesce(F.col("genres"), F.array().cast("array<string>")).alias("genres"),
            F.col("best.popularidade").alias("popularity"),
            F.col("reading.contagem_votos").alias("votes"),
            F.col("reading.media_votos").alias("rating"),
            F.col("runtime"),
            F.col("period.ano_lancamento").alias("year"),
            F.col("period.mes_lancamento").alias("month"),
        )
    )


def films_from_trusted(popular: DataFrame, lookup: DataFrame, runtimes: DataFrame) -> DataFrame:
    """The same view as :func:`films_view`, computed from TRUSTED popular rows in two aggregations.

    ``max`` and ``collect_set`` ignore repeats, so the dimensions' ``distinct`` steps are not needed: one
    aggregation per film gives popularity, title, genres and release month from a single scan, and one more
    gives the matched reading and runtime. ``popular`` holds ``id``, ``title``, ``popularity``,
    ``release_date``, ``vote_average``, ``vote_count`` and ``genre_id``; ``runtimes`` distinct
    ``(tituloPrincipal, tempoMinutos)``.
    """
    named = join_lookup(popular, lookup, "genre_id")
    per_film = named.groupBy("id").agg(
        F.max(F.struct("popularity", "title")).alias("best"),
        F.array_sort(F.collect_set("genre_name")).alias("genres"),
        F.max(F.struct(F.year("release_date").alias("y"), F.month("release_date").alias("m"))).alias("period"),
    )
    fact = fact_popular(popular, runtimes)
    reading = fact.groupBy(F.col("id_filme").alias("id")).agg(
        F.max(F.struct("contagem_votos", "media_votos")).alias("reading"),
        F.max("duracao_minutos").alias("runtime"),
    )
    return reading.join(per_film, "id", "left").select(
        F.col("id").cast("int").alias("id"),
        F.col("best.title").alias("title"),
        F.coalesce(F.col("genres"), F.array().cast("array<string>")).alias("genres"),
        F.col("best.popularity").alias("popularity"),
        F.col("reading.contagem_votos").alias("votes"),
        F.col("reading.media_votos").alias("rating"),
        F.col("runtime"),
        F.col("period.y").alias("year"),
        F.col("period.m").alias("month"),
    )


def _popularity_order() -> list[Column]:
    return [F.col("popularity").desc_nulls_last(), F.col("id").asc_nulls_last()]


def most_popular(films: DataFrame, n: int) -> DataFrame:
    """The ``n`` films with the greatest popularity, ties by smaller id; all films if fewer."""
    return top_k(films, _popularity_order(), n, rank_col=None)


def is_focus(genres: Column, focus=FOCUS_GENRES) -> Column:
    """True when ``genres`` holds at least one focus name, compared exactly."""
    return F.exists(genres, lambda g: g.isin(list(focus)))


def focus_genre_share(films: DataFrame, n: int = 100, focus=FOCUS_GENRES) -> DataFrame:
    """Among the ``n`` most popular films, focus-genre films against the rest: always two rows."""
    pop = most_popular(films, n).withColumn("focus", is_focus(F.col("genres"), focus))
    f, o = F.col("focus"), ~F.col("focus")
    totals = pop.agg(
        F.count(F.lit(1)).alias("population"),
        F.sum("votes").alias("all_votes"),
        F.count(F.when(f, 1)).alias("focus_films"),
        F.count(F.when(o, 1)).alias("other_films"),
        F.sum(F.when(f, F.col("votes"))).alias("focus_votes"),
        F.sum(F.when(o, F.col("votes"))).alias("other_votes"),
        F.avg(F.when(f, F.col("rating"))).alias("focus_rating"),
        F.avg(F.when(o, F.col("rating"))).alias("other_rating"),
    )
    groups = F.array(*[
        F.struct(
            F.lit(g).alias("group_name"),
            F.col(f"{g}_films").alias("films"),
            F.coalesce(F.col(f"{g}_votes"), F.lit(0)).cast("bigint").alias("votes"),
            F.col(f"{g}_rating").alias("mean_rating"),
        )
        for g in ("focus", "other")
    ])
    all_votes = F.coalesce(F.col("all_votes"), F.lit(0))
    return totals.select("population", all_votes.alias("all_votes"), F.inline(groups)).select(
        "group_name",
        "films",
        F.try_divide(F.col("films").cast("double"), F.col("population")).alias("film_share"),
        "votes",
        F.when(F.col("all_votes") != 0, F.col("votes") / F.col("all_votes")).alias("vote_share"),
        "mean_rating",
    )


def focus_genre_runtime(films: DataFrame, n: int = 100, focus=FOCUS_GENRES) -> DataFrame:
    """On the same population, mean runtime of focus and other films and their difference."""
    pop = most_popular(films, n).withColumn("focus", is_focus(F.col("genres"), focus))
    f, o = F.col("focus"), ~F.col("focus")
    return pop.agg(
        F.count(F.when(f, 1)).alias("focus_films"),
        F.count(F.when(o, 1)).alias("other_films"),
        F.avg(F.when(f, F.col("runtime"))).alias("focus_runtime"),
        F.avg(F.when(o, F.col("runtime"))).alias("other_runtime"),
    ).withColumn("runtime_diff", F.col("focus_runtime") - F.col("other_runtime"))


def average_rating(films: DataFrame) -> DataFrame:
    """Mean rating: plain, vote-weighted, and over voted films only (unvoted films carry 0.0)."""
    both = F.col("rating").isNotNull() & F.col("votes").isNotNull()
    return films.agg(
        F.count(F.lit(1)).alias("films"),
        F.avg("rating").alias("mean_rating"),
        F.sum(F.when(both, F.col("rating") * F.col("votes"))).alias("rv"),
        F.sum(F.when(both, F.col("votes"))).alias("v"),
        F.avg(F.when(F.col("votes") > 0, F.col("rating"))).alias("voted_mean_rating"),
    ).select(
        "films",
        "mean_rating",
        F.when(F.col("v") != 0, F.col("rv") / F.col("v")).alias("weighted_rating"),
        "voted_mean_rating",
    )


def votes_per_movie(films: DataFrame) -> DataFrame:
    """Vote count per film."""
    return films.select("id", "title", "votes")


def genre_distribution(films: DataFrame) -> DataFrame:
    """Per genre name: films, share of all films, votes and mean rating; films without genres form a NULL group.

    Each film contributes one row per genre plus one ``total`` row, so one aggregation yields both the
    per-genre figures and the film count; the share is then taken over the aggregated rows (one per genre).
    """
    tagged = F.concat(
        F.transform(F.col("genres"), lambda g: F.struct(F.lit(False).alias("total"), g.alias("genre"))),
        F.when(F.size("genres") == 0, F.array(F.struct(F.lit(False).alias("total"), F.lit(None).cast("string").alias("genre"))))
        .otherwise(F.array().cast("array<struct<total:boolean,genre:string>>")),
        F.array(F.struct(F.lit(True).alias("total"), F.lit(None).cast("string").alias("genre"))),
    )
    counts = (
        films.select(F.inline(tagged), "votes", "rating")
        .groupBy("total", "genre")
        .agg(F.count(F.lit(1)).alias("films"), F.sum("votes").cast("bigint").alias("votes"),
             F.avg("rating").alias("mean_rating"))
    )
    all_films = F.max(F.when(F.col("total"), F.col("films"))).over(Window.partitionBy())
    return counts.withColumn("all_films", all_films).where(~F.col("total")).select(
        "genre", "films", (F.col("films") / F.col("all_films")).alias("film_share"), "votes", "mean_rating"
    )


def top_popular(films: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular films with their readings, ranked 1..k."""
    return top_k(films, _popularity_order(), k, "rank").select(
        F.col("rank").cast("int"), "id", "title", "popularity", "votes", "rating"
    )


def _period_metrics() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("films"),
        F.sum("votes").cast("bigint").alias("votes"),
        F.avg("popularity").alias("mean_popularity"),
    ]


def metrics_by_period(films: DataFrame) -> DataFrame:
    """Film count, votes and mean popularity per release (year, month)."""
    return films.groupBy("year", "month").agg(*_period_metrics())


def film_languages(popular: DataFrame) -> DataFrame:
    """Each film's language: the greatest ``original_language`` among its TRUSTED popular rows."""
    return popular.groupBy("id").agg(F.max("original_language").alias("language"))


def metrics_by_language(films: DataFrame, popular: DataFrame) -> DataFrame:
    """Film count, votes and mean popularity per original language."""
    return (
        films.join(film_languages(popular), "id", "left")
        .groupBy("language")
        .agg(*_period_metrics())
    )


def metrics_by_popularity_band(films: DataFrame, width: float = 10.0) -> DataFrame:
    """Film count, votes and mean popularity per fixed-width popularity band."""
    band = (F.floor(F.col("popularity") / F.lit(float(width))) * F.lit(float(width))).cast("double")
    return films.groupBy(band.alias("band_start")).agg(*_period_metrics())


def dashboard_summary(films: DataFrame) -> DataFrame:
    """One headline row: films, mean rating, total and per-film votes, genre count and the top film.

    Each film contributes one film row and one row per genre, so a single aggregation computes every figure.
    """
    tagged = F.concat(
        F.array(F.struct(F.lit(True).alias("film"), F.lit(None).cast("string").alias("genre"))),
        F.transform(F.col("genres"), lambda g: F.struct(F.lit(False).alias("film"), g.alias("genre"))),
    )
    rows = films.select(F.inline(tagged), "id", "popularity", "votes", "rating")
    film = F.col("film")
    top = F.struct(F.col("popularity").isNotNull(), F.col("popularity"), -F.col("id"), F.col("id").alias("id"))
    return rows.agg(
        F.count(F.when(film, 1)).alias("films"),
        F.avg(F.when(film, F.col("rating"))).alias("mean_rating"),
        F.sum(F.when(film, F.col("votes"))).cast("bigint").alias("total_votes"),
        F.count_distinct(F.when(~film, F.col("genre"))).alias("genres"),
        F.max(F.when(film, top)).alias("top"),
    ).select(
        "films",
        "mean_rating",
        "total_votes",
        F.try_divide(F.col("total_votes").cast("double"), F.col("films")).alias("votes_per_film"),
        "genres",
        F.col("top.id").alias("top_film_id"),
    )


def rating_regression(films: DataFrame) -> DataFrame:
    """Least squares of rating on an intercept, ln(1 + votes) and runtime, over films with votes above 0.

    The fit is solved from one aggregate of population (co)variances, which Spark merges with numerically
    stable updates, so the whole job is a single pass with partial aggregation and no driver round trip.
    Coefficients and r2 are NULL below three rows or for a singular design.
    """
    rows = films.where((F.col("votes") > 0) & F.col("rating").isNotNull() & F.col("runtime").isNotNull()).select(
        F.col("rating").alias("y"), F.log1p("votes").alias("x1"), F.col("runtime").cast("double").alias("x2")
    )
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"),
        F.var_pop("x1").alias("v11"), F.var_pop("x2").alias("v22"), F.covar_pop("x1", "x2").alias("v12"),
        F.covar_pop("x1", "y").alias("c1y"), F.covar_pop("x2", "y").alias("c2y"), F.var_pop("y").alias("vyy"),
    )
    v11, v22, v12 = F.col("v11"), F.col("v22"), F.col("v12")
    det = v11 * v22 - v12 * v12
    ok = (F.col("n") >= 3) & (v11 > 0) & (v22 > 0) & (det > F.lit(1e-12) * v11 * v22)
    b1 = (F.col("c1y") * v22 - F.col("c2y") * v12) / det
    b2 = (F.col("c2y") * v11 - F.col("c1y") * v12) / det
    fit = m.select(
        "n", "my", "m1", "m2", "vyy", "c1y", "c2y",
        F.when(ok, b1).alias("b1"), F.when(ok, b2).alias("b2"),
    )
    explained = F.col("b1") * F.col("c1y") + F.col("b2") * F.col("c2y")
    return fit.select(
        "n",
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("intercept"),
        F.col("b1").alias("coef_log_votes"),
        F.col("b2").alias("coef_runtime"),
        F.when(F.col("b1").isNotNull(), F.when(F.col("vyy") > 0, explained / F.col("vyy")).otherwise(F.lit(1.0))).alias("r2"),
    )
