"""Analytics over the landed credit rows (movies and series).

Conventions shared by every job here:

* An **artist** is ``nomeArtista`` compared exactly together with ``birth_year`` (``anoNascimento`` typed by
  the strict int rule); NULL birth years compare equal, so undated namesakes merge. There is no artist id.
* A title's **genres** are the distinct items of ``genero`` over its rows, split on a comma and any white space,
  without ``\\N`` or empty items, compared exactly.
* Per-title values (year, runtime, votes) are the greatest typed value among the title's rows.

One title id carries a large share of all rows. Every per-title step is an aggregation whose partial
(map-side) phase collapses that title before the shuffle; distinct counts are planned by Spark as a first
aggregation on ``(key, value)``, which spreads the hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit import schemas
from lakekit.functions.lineage import MOVIE_CSV_DATE_SEGMENT, path_date
from lakekit.functions.typing import (
    NULL_TOKEN, clean_items, parse_bigint, parse_double, parse_int, split_list, without_empty,
)
from lakekit.operators.ranking import top_k


def artist_columns() -> list[Column]:
    """The artist key: exact name and typed birth year."""
    return [F.col("nomeArtista"), parse_int("anoNascimento").alias("birth_year")]


def _character() -> Column:
    p = F.col("personagem")
    return F.when(p.isNotNull() & (p != F.lit(NULL_TOKEN)), p)


def title_genres(credits: DataFrame) -> DataFrame:
    """Distinct ``(id, genre)`` pairs: a title's genre items over all its rows."""
    return credits.select("id", F.explode(clean_items(split_list("genero"))).alias("genre")).distinct()


def title_facts(credits: DataFrame) -> DataFrame:
    """One row per title id: greatest typed year, runtime and votes, and the greatest title text."""
    return credits.groupBy("id").agg(
        F.max("tituloPincipal").alias("title"),
        F.max(parse_int("anoLancamento")).alias("year"),
        F.max(parse_int("tempoMinutos")).alias("runtime"),
        F.max(parse_int("numeroVotos")).alias("votes"),
    )


def artist_filmography(credits: DataFrame) -> DataFrame:
    """Per artist: distinct titles, credit rows, first and last release year, distinct characters."""
    return credits.select(*artist_columns(), "id", parse_int("anoLancamento").alias("year"),
                          _character().alias("character")).groupBy("nomeArtista", "birth_year").agg(
        F.count_distinct("id").alias("titles"),
        F.count(F.lit(1)).alias("credits"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("character").alias("characters"),
    )


def top_cast_by_votes(credits: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` artists whose distinct credited titles gather the most votes (a title's votes counted once)."""
    votes = credits.groupBy("id").agg(F.coalesce(F.max(parse_int("numeroVotos")), F.lit(0)).alias("title_votes"))
    pairs = credits.select(*artist_columns(), "id").distinct()
    per_artist = pairs.join(votes, "id").groupBy("nomeArtista", "birth_year").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("title_votes").cast("bigint").alias("votes")
    )
    order = [F.col("votes").desc(), F.col("nomeArtista").asc(), F.col("birth_year").asc_nulls_last()]
    return top_k(per_artist, order, k, "rank").select(
        F.col("rank").cast("int"), "nomeArtista", "birth_year", "titles", "votes"
    )


def cast_size_per_title(credits: DataFrame) -> DataFrame:
    """Per title id: greatest title text, credit rows, distinct artists and distinct characters."""
    artist = F.struct(*artist_columns())
    return credits.groupBy("id").agg(
        F.max("tituloPincipal").alias("title"),
        F.count(F.lit(1)).alias("credits"),
        F.count_distinct(artist).alias("artists"),
        F.count_distinct(_character()).alias("characters"),
    )


def genre_runtime_stats(credits: DataFrame) -> DataFrame:
    """Per genre: titles with a known runtime, and the mean, least and greatest of those runtimes."""
    runtimes = credits.groupBy("id").agg(F.max(parse_int("tempoMinutos")).alias("runtime")).where(
        F.col("runtime").isNotNull()
    )
    return title_genres(credits).join(runtimes, "id").groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("runtime").alias("mean_runtime"),
        F.min("runtime").alias("min_runtime"),
        F.max("runtime").alias("max_runtime"),
    )


def genre_pair_cooccurrence(credits: DataFrame) -> DataFrame:
    """Titles carrying each unordered pair of different genres, ``genre_a`` before ``genre_b``.

    A title's genre set is bounded by the genre vocabulary, so its pairs are few; the set itself is built by
    a partial ``collect_set`` that never holds more than the vocabulary per key.
    """
    sets = credits.select("id", F.explode(clean_items(split_list("genero"))).alias("g")).groupBy("id").agg(
        F.array_sort(F.collect_set("g")).alias("gs")
    )
    pairs = sets.select("id", F.posexplode("gs").alias("i", "a"), "gs").select(
        "id", "a", F.explode(F.slice("gs", F.col("i") + 2, F.size("gs"))).alias("b")
    )
    return pairs.groupBy(F.col("a").alias("genre_a"), F.col("b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("titles")
    )


def profession_counts(credits: DataFrame) -> DataFrame:
    """Per profession item: distinct artists listing it and credit rows whose list contains it."""
    rows = credits.select(
        *artist_columns(), F.explode(F.array_distinct(without_empty(split_list("profissao")))).alias("profession")
    )
    return rows.groupBy("profession").agg(
        F.count_distinct(F.struct("nomeArtista", "birth_year")).alias("artists"),
        F.count(F.lit(1)).alias("credits"),
    )


def known_for_resolution(movies: DataFrame, series: DataFrame) -> DataFrame:
    """Per known-for title id: distinct artists referencing it, and whether either credit table has that id."""
    items = movies.select(*artist_columns(), F.explode(without_empty(split_list("titulosMaisConhecidos"))).alias("title_id"))
    referencing = items.groupBy("title_id").agg(
        F.count_distinct(F.struct("nomeArtista", "birth_year")).alias("referencing_artists")
    )
    ids = movies.select("id").union(series.select("id")).distinct().withColumn("known", F.lit(True))
    return referencing.join(ids, referencing.title_id == ids.id, "left").select(
        "title_id", "referencing_artists", F.coalesce("known", F.lit(False)).alias("known")
    )


def series_run_length(series: DataFrame) -> DataFrame:
    """Per series: first and last year, whether it still runs, and the years it ran."""
    return series.groupBy("id").agg(
        F.max("tituloPincipal").alias("title"),
        F.min(parse_int("anoLancamento")).alias("start_year"),
        F.max(parse_int("anoTermino")).alias("end_year"),
    ).select(
        "id", "title", "start_year", "end_year",
        F.col("end_year").isNull().alias("running"),
        (F.col("end_year") - F.col("start_year")).alias("years"),
    )


def cast_age_at_release(credits: DataFrame) -> DataFrame:
    """Per title with a release year: how old its distinct dated cast was (ages may be negative)."""
    release = credits.groupBy("id").agg(F.max(parse_int("anoLancamento")).alias("release_year")).where(
        F.col("release_year").isNotNull()
    )
    cast = credits.select("id", *artist_columns()).where(F.col("birth_year").isNotNull()).distinct()
    return cast.join(release, "id").withColumn("age", F.col("release_year") - F.col("birth_year")).groupBy(
        "id", "release_year"
    ).agg(
        F.count(F.lit(1)).alias("cast_with_age"),
        F.avg("age").alias("mean_age"),
        F.min("age").alias("youngest"),
        F.max("age").alias("oldest"),
    )


def decade_genre_trend(credits: DataFrame) -> DataFrame:
    """Titles per release decade and genre."""
    years = credits.groupBy("id").agg(F.max(parse_int("anoLancamento")).alias("year")).where(F.col("year").isNotNull())
    return title_genres(credits).join(years, "id").groupBy(
        (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade"), "genre"
    ).agg(F.count(F.lit(1)).alias("titles"))


def namesake_titles(credits: DataFrame) -> DataFrame:
    """Titles carried by two or more distinct ids, with credit rows and distinct typed runtimes."""
    return credits.groupBy(F.col("tituloPincipal").alias("title")).agg(
        F.count_distinct("id").alias("title_ids"),
        F.count(F.lit(1)).alias("credits"),
        F.count_distinct(parse_int("tempoMinutos")).alias("runtimes"),
    ).where(F.col("title_ids") >= 2)


def credit_dedup(credits: DataFrame) -> DataFrame:
    """Exact repeated credit rows collapsed: copies and distinct source files per distinct row."""
    cols = schemas.MOVIE_CSV_COLUMNS
    return credits.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files")
    )


def credit_relanding_report(credits: DataFrame) -> DataFrame:
    """Title ids whose credits came from two or more files, with first and last landing date."""
    return credits.withColumn("landed", path_date("source_file", MOVIE_CSV_DATE_SEGMENT)).groupBy("id").agg(
        F.count_distinct("source_file").alias("files"),
        F.min("landed").alias("first_date"),
        F.max("landed").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
    ).where(F.col("files") >= 2)


def data_quality_report(credits: DataFrame, table_name: str) -> DataFrame:
    """Per column of a credit table: rows, NULLs, ``\\N`` tokens and numeric text that fails typing.

    One aggregation computes every column's counts; the wide result row is then unpivoted.
    """
    cols = [c for c in credits.columns if c != "source_file"] + ["source_file"]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        v = F.col(c)
        aggs.append(F.count(F.when(v.isNull(), 1)).alias(f"n{i}"))
        aggs.append(F.count(F.when(v == F.lit(NULL_TOKEN), 1)).alias(f"t{i}"))
        if c in schemas.INT_COLUMNS or c in schemas.DOUBLE_COLUMNS:
            typed = parse_double(v) if c in schemas.DOUBLE_COLUMNS else parse_int(v)
            bad = v.isNotNull() & (v != F.lit(NULL_TOKEN)) & typed.isNull()
            aggs.append(F.count(F.when(bad, 1)).alias(f"u{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"u{i}"))
    wide = credits.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"), F.col(f"t{i}").alias("null_tokens"),
                 F.col(f"u{i}").alias("unparsable"))
        for i, c in enumerate(cols)
    ])
    return wide.select(F.col("_rows").alias("rows"), F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "null_tokens", "unparsable"
    )


def csv_infer_types(credits: DataFrame, columns: list[str] = schemas.MOVIE_CSV_COLUMNS) -> DataFrame:
    """Per CSV column, the narrowest of int, bigint, double that every non-NULL value parses as, else string."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.count(F.when(v.isNotNull() & parse_int(v).isNull(), 1)).alias(f"i{i}"),
            F.count(F.when(v.isNotNull() & parse_bigint(v).isNull(), 1)).alias(f"b{i}"),
            F.count(F.when(v.isNotNull() & parse_double(v).isNull(), 1)).alias(f"d{i}"),
        ]
    wide = credits.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(F.col(f"n{i}") == 0, "string")
            .when(F.col(f"i{i}") == 0, "int")
            .when(F.col(f"b{i}") == 0, "bigint")
            .when(F.col(f"d{i}") == 0, "double")
            .otherwise("string").alias("inferred_type"),
        )
        for i, c in enumerate(columns)
    ])
    return wide.select(F.inline(entries))


def approx_distinct_artists_by_genre(credits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct artist names per genre with a HyperLogLog++ sketch merged across partitions."""
    return credits.select("nomeArtista", F.explode(F.array_distinct(clean_items(split_list("genero")))).alias("genre")).groupBy(
        "genre"
    ).agg(F.approx_count_distinct("nomeArtista", rsd).alias("artists"))


def approx_runtime_quantiles(credits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per genre: exact title count and approximate median and 90th percentile of title runtimes."""
    runtimes = credits.groupBy("id").agg(F.max(parse_int("tempoMinutos")).alias("runtime")).where(
        F.col("runtime").isNotNull()
    )
    q = F.percentile_approx("runtime", [0.5, 0.9], accuracy)
    return title_genres(credits).join(runtimes, "id").groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"), q.alias("q")
    ).select("genre", "titles", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def approx_frequent_titles(credits: DataFrame, share: float = 0.0075) -> DataFrame:
    """Titles holding at least ``share`` of all credit rows: the hot keys of the title join.

    Counting rows per title is one aggregation with map-side combining, so the counts are exact at the
    cost of a sketch; the threshold sits between the 0.5% that must not be reported and the 1% that must.
    """
    per_title = credits.groupBy(F.col("tituloPincipal").alias("title")).agg(F.count(F.lit(1)).alias("rows"))
    total = credits.count()
    return per_title.where(F.col("rows") >= F.lit(total * share))


def series_genre_distribution(series: DataFrame) -> DataFrame:
    """Per genre of the series credits: titles, mean episode runtime and mean rating, each title counted once.

    A title's runtime and rating are its greatest typed values; its genres the distinct clean items of
    ``genero`` over its rows.
    """
    per_title = series.groupBy("id").agg(
        F.max(parse_int("tempoMinutos")).alias("runtime"), F.max(parse_double("notaMedia")).alias("rating")
    )
    return title_genres(series).join(per_title, "id").groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"), F.avg("runtime").alias("mean_runtime"), F.avg("rating").alias("mean_rating")
    )
