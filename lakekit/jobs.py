"""Every job of the lake, runnable against a folder of landed tables.

Each function takes a :class:`~pyspark.sql.SparkSession` and ``root``, the folder holding the landed tables
as ``{root}/{name}.parquet``:

* ``movie_credits``, ``series_credits``: landed CSV credit rows, all text, with ``source_file``;
* ``credit_lines``: raw text lines of landed CSV files;
* ``popular_pages``, ``now_playing_pages``: landed feed pages, one row per file;
* ``genre_lists``: landed genre documents;
* ``api_responses``: the raw response log of the paged API.

Each returns a lazy DataFrame; jobs that write (landing, the lake refresh, catalog registration) write under a
fresh folder inside ``spark.checkpoint.dir`` and return what they report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.typing import parse_double, parse_int
from lakekit.operators.generate import product_size
from lakekit.plans import breakdown, classifier, collaborations, day_spans
from lakekit.plans import credits as credit_plan
from lakekit.plans import feeds as feed_plan
from lakekit.plans import films as films_plan
from lakekit.plans import genre_history
from lakekit.plans import graph as graph_plan
from lakekit.plans import lake as lake_plan
from lakekit.plans import incremental, raw_refresh, star, titles, trusted
from lakekit.schemas import (
    MOVIE_CSV_COLUMNS, MOVIE_LIST_COLUMNS, SERIES_CSV_COLUMNS, SERIES_LIST_COLUMNS, TRUSTED_FEED_COLUMNS,
)
from lakekit.sources import csv_lines, drift, landing, responses, salvage
from lakekit.sources.files import json_scan_inferred, read_landed
from lakekit.sources.keyed import KeyedTable
from lakekit.sources.sinks import fresh_dir, read_dated, stored, write_dated


# -- inputs -------------------------------------------------------------------------------------------------

def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_landed(spark, root, name)


def trusted_movies(spark: SparkSession, root: str) -> DataFrame:
    """Landed movie credits to the typed, exploded TRUSTED movies table."""
    return trusted.trusted_movies(_t(spark, root, "movie_credits"))


def trusted_series(spark: SparkSession, root: str) -> DataFrame:
    """Landed series credits to the typed, exploded TRUSTED series table."""
    return trusted.trusted_series(_t(spark, root, "series_credits"))


def trusted_popular(spark: SparkSession, root: str) -> DataFrame:
    """Popular-feed pages to TRUSTED film-by-genre rows with lineage."""
    return trusted.trusted_feed(_t(spark, root, "popular_pages"))


def _popular(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """TRUSTED popular rows with only ``columns``, reading only the page fields they need."""
    return trusted.trusted_feed(_t(spark, root, "popular_pages"), list(columns))


STAR_COLUMNS = ("id", "title", "popularity", "release_date", "vote_average", "vote_count", "genre_id")


def trusted_now_playing(spark: SparkSession, root: str) -> DataFrame:
    """Now-playing pages to TRUSTED film-by-genre rows with lineage."""
    return trusted.trusted_feed(_t(spark, root, "now_playing_pages"))


def trusted_genres(spark: SparkSession, root: str) -> DataFrame:
    """Genre documents to the TRUSTED genre lookup with lineage."""
    return trusted.trusted_genres(_t(spark, root, "genre_lists"))


# -- star schema --------------------------------------------------------------------------------------------

def dim_time(spark: SparkSession, root: str) -> DataFrame:
    """The REFINED time dimension."""
    return star.dim_time(_popular(spark, root, "id", "release_date"))


def dim_movie(spark: SparkSession, root: str) -> DataFrame:
    """The REFINED film dimension, genre names from the lookup of all genre documents."""
    popular = _popular(spark, root, "title", "popularity", "id", "genre_id")
    return star.dim_movie(popular, trusted.genre_lookup(trusted_genres(spark, root)))


def fact_popular(spark: SparkSession, root: str) -> DataFrame:
    """The REFINED popular-film fact, one row per distinct reading and matched runtime."""
    runtimes = star.title_runtimes_from_credits(_t(spark, root, "movie_credits"))
    return star.fact_popular(_popular(spark, root, "id", "vote_average", "vote_count", "title"), runtimes, runtime="all")


def fact_popular_max_runtime(spark: SparkSession, root: str) -> DataFrame:
    """The popular-film fact keeping the greatest matched runtime per reading."""
    runtimes = star.title_runtimes_from_credits(_t(spark, root, "movie_credits"))
    return star.fact_popular(_popular(spark, root, "id", "vote_average", "vote_count", "title"), runtimes, runtime="max")


def films_view(spark: SparkSession, root: str) -> DataFrame:
    """One row per film in the fact with a deterministic title, popularity, reading, runtime and month."""
    popular = _popular(spark, root, *STAR_COLUMNS)
    lookup = trusted.genre_lookup(trusted_genres(spark, root))
    runtimes = star.title_runtimes_from_credits(_t(spark, root, "movie_credits"))
    return films_plan.films_from_trusted(popular, lookup, runtimes)


# -- dashboard questions over the films view ----------------------------------------------------------------

def focus_genre_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of Drama and Romance among the 100 most popular films: films, votes and mean rating."""
    return films_plan.focus_genre_share(films_view(spark, root))


def focus_genre_runtime(spark: SparkSession, root: str) -> DataFrame:
    """Mean runtime of Drama/Romance films against the other most popular films."""
    return films_plan.focus_genre_runtime(films_view(spark, root))


def average_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean film rating: plain, vote-weighted and over voted films."""
    return films_plan.average_rating(films_view(spark, root))


def votes_per_movie(spark: SparkSession, root: str) -> DataFrame:
    """Vote count per film."""
    return films_plan.votes_per_movie(films_view(spark, root))


def genre_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Films, share, votes and mean rating per genre."""
    return films_plan.genre_distribution(films_view(spark, root))


def top_popular(spark: SparkSession, root: str) -> DataFrame:
    """The ten most popular films with their readings."""
    return films_plan.top_popular(films_view(spark, root))


def metrics_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Films, votes and mean popularity per release year and month."""
    return films_plan.metrics_by_period(films_view(spark, root))


def metrics_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Films, votes and mean popularity per original language."""
    return films_plan.metrics_by_language(films_view(spark, root), _popular(spark, root, "id", "original_language"))


def metrics_by_popularity_band(spark: SparkSession, root: str) -> DataFrame:
    """Films, votes and mean popularity per popularity band of width 10."""
    return films_plan.metrics_by_popularity_band(films_view(spark, root))


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    """The one-row dashboard headline."""
    return films_plan.dashboard_summary(films_view(spark, root))


def rating_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of rating on log votes and runtime."""
    return films_plan.rating_regression(films_view(spark, root))


# -- credit analytics ---------------------------------------------------------------------------------------

def _movies(spark, root):
    return _t(spark, root, "movie_credits")


def artist_filmography(spark: SparkSession, root: str) -> DataFrame:
    """Per artist: titles, credits, career span and characters."""
    return credit_plan.artist_filmography(_movies(spark, root))


def top_cast_by_votes(spark: SparkSession, root: str) -> DataFrame:
    """The 20 artists whose credited titles gather the most votes."""
    return credit_plan.top_cast_by_votes(_movies(spark, root))


def cast_size_per_title(spark: SparkSession, root: str) -> DataFrame:
    """Per title id: credit rows, distinct artists and distinct characters."""
    return credit_plan.cast_size_per_title(_movies(spark, root))


def genre_runtime_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per genre: titles with a runtime and their mean, least and greatest runtime."""
    return credit_plan.genre_runtime_stats(_movies(spark, root))


def genre_pair_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Titles per pair of genres found together."""
    return credit_plan.genre_pair_cooccurrence(_movies(spark, root))


def profession_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per profession: distinct artists and credit rows."""
    return credit_plan.profession_counts(_movies(spark, root))


def known_for_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Known-for title ids resolved against credited movie and series ids."""
    return credit_plan.known_for_resolution(_movies(spark, root), _t(spark, root, "series_credits"))


def series_run_length(spark: SparkSession, root: str) -> DataFrame:
    """Per series: first and last year, still running, years run."""
    return credit_plan.series_run_length(_t(spark, root, "series_credits"))


def cast_age_at_release(spark: SparkSession, root: str) -> DataFrame:
    """Per movie title: ages of its dated cast at release."""
    return credit_plan.cast_age_at_release(_movies(spark, root))


def decade_genre_trend(spark: SparkSession, root: str) -> DataFrame:
    """Movie titles per release decade and genre."""
    return credit_plan.decade_genre_trend(_movies(spark, root))


def namesake_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles carried by several ids: the ambiguous keys of the title join."""
    return credit_plan.namesake_titles(_movies(spark, root))


def credit_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated credit rows collapsed with copies and files."""
    return credit_plan.credit_dedup(_movies(spark, root))


def credit_relanding_report(spark: SparkSession, root: str) -> DataFrame:
    """Titles landed in more than one file, with first and last landing date."""
    return credit_plan.credit_relanding_report(_movies(spark, root))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per column of both credit tables: rows, NULLs, missing-value tokens, unparsable numbers."""
    return credit_plan.data_quality_report(_movies(spark, root), "movie_credits").unionByName(
        credit_plan.data_quality_report(_t(spark, root, "series_credits"), "series_credits")
    )


def csv_infer_types(spark: SparkSession, root: str) -> DataFrame:
    """The type a schema-inferring draft read would give each movie CSV column."""
    return credit_plan.csv_infer_types(_movies(spark, root))


def approx_distinct_artists_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct artist names per genre."""
    return credit_plan.approx_distinct_artists_by_genre(_movies(spark, root))


def approx_runtime_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile runtime per genre."""
    return credit_plan.approx_runtime_quantiles(_movies(spark, root))


def approx_frequent_titles(spark: SparkSession, root: str) -> DataFrame:
    """Titles holding a large share of credit rows: the title join's hot keys."""
    return credit_plan.approx_frequent_titles(_movies(spark, root))


def series_genre_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per series genre: titles, mean episode runtime and mean rating."""
    return credit_plan.series_genre_distribution(_t(spark, root, "series_credits"))


def feed_rank_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each film's best daily position in the popular feed against its previous day."""
    return feed_plan.feed_rank_drift(_popular_pages(spark, root))


def artist_collaborations_top(spark: SparkSession, root: str) -> DataFrame:
    """The 20 pairs of artists credited together on the most movie titles."""
    return collaborations.artist_collaborations_top(_movies(spark, root))


def cast_overlap_between_titles(spark: SparkSession, root: str) -> DataFrame:
    """Per title and pair of its ids: the artists that both casts share."""
    return collaborations.cast_overlap_between_titles(_movies(spark, root))


# -- graphs -------------------------------------------------------------------------------------------------

def costar_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the co-credit graph."""
    return graph_plan.costar_components(_movies(spark, root))


def artist_hops_from_title(spark: SparkSession, root: str) -> DataFrame:
    """Co-credit hops from the cast of the busiest title."""
    return graph_plan.artist_hops_from_title(_movies(spark, root))


def title_link_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of titles over known-for links."""
    return graph_plan.title_link_rank(_movies(spark, root))


# -- feed analytics -----------------------------------------------------------------------------------------

def _popular_pages(spark, root):
    return _t(spark, root, "popular_pages")


def _now_playing_pages(spark, root):
    return _t(spark, root, "now_playing_pages")


def film_daily_readings(spark: SparkSession, root: str) -> DataFrame:
    """One reading per film and ingestion day of the popular feed."""
    return feed_plan.film_daily_readings(_popular_pages(spark, root))


def popularity_movers(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day popularity change per film."""
    return feed_plan.popularity_movers(feed_plan.film_daily_readings(_popular_pages(spark, root)))


def new_films_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Films per ingestion day and how many appear for the first time."""
    return feed_plan.new_films_per_day(_popular_pages(spark, root))


def feed_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per day: films in the popular feed, the now-playing feed and both."""
    return feed_plan.feed_overlap(_popular_pages(spark, root), _now_playing_pages(spark, root))


def now_playing_window_check(spark: SparkSession, root: str) -> DataFrame:
    """Per now-playing page: entries inside, outside or unknown against the claimed release window."""
    return feed_plan.now_playing_window_check(_now_playing_pages(spark, root))


def page_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Films listed more than once in a day's popular pages."""
    return feed_plan.page_repeats(_popular_pages(spark, root))


def page_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and day: pages landed, highest page, reported total and gaps."""
    return feed_plan.page_completeness(_popular_pages(spark, root), "popular").unionByName(
        feed_plan.page_completeness(_now_playing_pages(spark, root), "now_playing")
    )


def language_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day: distinct films and share by original language."""
    return feed_plan.language_share_by_day(_popular_pages(spark, root))


def film_current_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current table: each film's latest popular-feed reading, merged day by day as pages landed."""
    readings = feed_plan.readings(_popular_pages(spark, root))
    current = KeyedTable(spark, fresh_dir(spark, "current"), readings.schema, ["id"])
    current.merge_days(readings, "fetched_at", feed_plan.upsert_current)
    return current.read()


def film_vote_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity-dated history of each film's vote reading, to which each day's pages add versions."""
    readings = feed_plan.elements(_popular_pages(spark, root), ("source_file", "fetched_at"), ["vote_count", "vote_average"])
    return feed_plan.vote_history_by_day(readings, fresh_dir(spark, "history"))


def films_in_day_spans(spark: SparkSession, root: str) -> DataFrame:
    """Distinct films of the popular feed over every span of days, from stored daily figures."""
    return day_spans.films_in_day_spans(stored(day_spans.daily_figures(_popular_pages(spark, root)), "daily-figures"))


def focus_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day: share of Drama/Romance films among that day's 100 most popular films."""
    return feed_plan.focus_share_by_day(
        _popular(spark, root, "id", "popularity", "genre_id", "source_file"), trusted.genre_lookup(trusted_genres(spark, root))
    )


def late_files_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and path date: files landed after their day and the longest delay."""
    return feed_plan.late_files_report(_popular_pages(spark, root), "popular").unionByName(
        feed_plan.late_files_report(_now_playing_pages(spark, root), "now_playing")
    )


def batch_date(spark: SparkSession, root: str) -> DataFrame:
    """Earliest ingestion date of each landed feed table."""
    out = None
    for name in ("popular_pages", "now_playing_pages", "genre_lists"):
        part = feed_plan.batch_date(_t(spark, root, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def unknown_genre_ids(spark: SparkSession, root: str) -> DataFrame:
    """Genre ids used by feed entries that no genre document defines."""
    docs = _t(spark, root, "genre_lists")
    return feed_plan.unknown_genre_ids(_popular_pages(spark, root), docs, "popular").unionByName(
        feed_plan.unknown_genre_ids(_now_playing_pages(spark, root), docs, "now_playing")
    )


def genre_lookup_changes(spark: SparkSession, root: str) -> DataFrame:
    """Genres added, removed or renamed between successive genre documents."""
    return feed_plan.genre_lookup_changes(_t(spark, root, "genre_lists"))


def _credit_title_ids(spark, root):
    return _movies(spark, root).where(trusted.movie_rows_exist()).select(
        F.col("tituloPincipal").alias("tituloPrincipal"), F.col("id").alias("credit_id")
    ).distinct()


def title_match_report(spark: SparkSession, root: str) -> DataFrame:
    """Per popular film: exact and loose title matches and namesake ids."""
    return feed_plan.title_match_report(_popular(spark, root, "id", "title"), _credit_title_ids(spark, root))


def film_credit_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Per popular film: the one credited title id with its title and release year, and that id's runtime."""
    credits = _movies(spark, root).where(trusted.movie_rows_exist()).select(
        F.col("id").alias("credit_id"), F.col("tituloPincipal").alias("title"),
        parse_int("anoLancamento").alias("year"), parse_int("tempoMinutos").alias("runtime"))
    return feed_plan.film_credit_crosswalk(_popular(spark, root, "id", "title", "release_date"), credits)


def film_genres_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Per film, genre id and the name it had when the film was read: readings, first and last."""
    return genre_history.film_genres_as_known(_popular_pages(spark, root), _t(spark, root, "genre_lists"))


def misspelt_title_links(spark: SparkSession, root: str) -> DataFrame:
    """Credited titles that popular films without an exact match most likely mean."""
    credited = _movies(spark, root).where(trusted.movie_rows_exist()).select(F.col("tituloPincipal").alias("credited_title"))
    return titles.misspelt_title_links(_popular(spark, root, "title"), credited)


def film_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Per popular film, the step at which it is lost on the way to the dashboard."""
    credited = _movies(spark, root).where(trusted.movie_rows_exist()).select(
        F.col("tituloPincipal").alias("title"), parse_int("tempoMinutos").alias("runtime"))
    return titles.film_loss_report(_popular_pages(spark, root), credited)


def credit_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Credit rows, titles and artists by genre, artist category and profession, with all subtotals."""
    return breakdown.credit_breakdown(_movies(spark, root))


def rating_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Feed rating against the CSV rating of every credited title sharing the exact title."""
    ratings = _movies(spark, root).where(trusted.movie_rows_exist()).select(
        F.col("tituloPincipal").alias("tituloPrincipal"), F.col("id").alias("credit_id"),
        parse_double("notaMedia").alias("notaMedia"),
    )
    return feed_plan.rating_consistency(_popular(spark, root, "id", "title", "vote_average"), ratings)


def title_join_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per title on both sides of the exact title join: rows, pairs and runtimes."""
    per_title = _movies(spark, root).where(trusted.movie_rows_exist()).groupBy(
        F.col("tituloPincipal").alias("tituloPrincipal")
    ).agg(
        F.sum(product_size(MOVIE_LIST_COLUMNS)).alias("movies_rows"),
        F.count_distinct(parse_int("tempoMinutos")).alias("runtimes"),
    )
    return feed_plan.title_join_fanout(_popular(spark, root, "title"), per_title)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first five TRUSTED popular rows in a fixed order."""
    return feed_plan.preview_rows(_popular(spark, root, "id", "title", "genre_id", "popularity", "source_file"))


def unify_sources(spark: SparkSession, root: str) -> DataFrame:
    """CSV and API sources under one schema, distinct rows."""
    return feed_plan.unify_sources(
        trusted.credit_genre_rows(_movies(spark, root), MOVIE_CSV_COLUMNS, MOVIE_LIST_COLUMNS),
        trusted.credit_genre_rows(_t(spark, root, "series_credits"), SERIES_CSV_COLUMNS, SERIES_LIST_COLUMNS),
        _popular(spark, root, *STAR_COLUMNS),
        trusted.trusted_feed(_now_playing_pages(spark, root), list(STAR_COLUMNS)),
        trusted.genre_lookup(trusted_genres(spark, root)),
    )


def overview_genre_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes genres-from-overview model: per-genre quality on held-out films of the popular feed."""
    return classifier.overview_genre_classifier(
        _popular_pages(spark, root), trusted.genre_lookup(trusted_genres(spark, root))
    )


# -- raw CSV lines and API responses ------------------------------------------------------------------------

def csv_scan_credit_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw pipe-delimited CSV lines parsed into text records, wrong-delimiter files refused."""
    return csv_lines.parse_credit_lines(_t(spark, root, "credit_lines"))


def reject_corrupt_credit_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV lines that cannot become credit records, with reason, from the quarantine table written for them."""
    return stored(csv_lines.reject_credit_lines(_t(spark, root, "credit_lines")), "quarantined-lines")


def reject_corrupt_responses(spark: SparkSession, root: str) -> DataFrame:
    """API responses that cannot be used, with reason, from the quarantine table written for them."""
    return stored(responses.reject_corrupt_responses(_t(spark, root, "api_responses")), "quarantined-responses")


def salvage_damaged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Complete films recovered from damaged feed pages; pages without any go to a quarantine table."""
    films, lost = salvage.salvage_pages(_t(spark, root, "api_responses"))
    stored(lost, "quarantined-pages")
    return films


def response_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields and value types that the API has sent, and when."""
    return drift.response_schema_drift(_t(spark, root, "api_responses"))


def pages_to_refetch(spark: SparkSession, root: str) -> DataFrame:
    """API pages that a day still lacks because every response for them was rejected."""
    return responses.pages_to_refetch(_t(spark, root, "api_responses"))


def json_scan_responses(spark: SparkSession, root: str) -> DataFrame:
    """Clean API response bodies read with the declared page schema."""
    return responses.scan_responses(_t(spark, root, "api_responses"))


# -- jobs that write ----------------------------------------------------------------------------------------

def land_credit_files(spark: SparkSession, root: str) -> DataFrame:
    """Land every raw movie CSV file under a dated RAW prefix and return the manifest."""
    lake = fresh_dir(spark, "landing")
    return landing.land_credit_files(_t(spark, root, "credit_lines"), lake, 2025, 9, 30)


def land_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Land each fetched API page as a dated JSON file and return the landed files.

    Requests that the API refused stay in the manifest; a page that could not be written fails the job.
    """
    lake = fresh_dir(spark, "landing")
    manifest = landing.land_feed_pages(_t(spark, root, "api_responses"), lake)
    lost = manifest.where(F.col("status") == "failed").first()
    if lost is not None:
        raise OSError(f"{lost.target} could not be written: {lost.error}")
    return manifest.where(F.col("status") == "ok").select("target", "resource", "page", "requested_at", "bytes")


def json_infer_schema(spark: SparkSession, root: str) -> DataFrame:
    """Landed API pages read back inferring their nested schema."""
    lake = fresh_dir(spark, "landing")
    landing.land_feed_pages(_t(spark, root, "api_responses"), lake)
    return json_scan_inferred(spark, f"{lake}/RAW/TMDB/JSON")


def lake_refresh(spark: SparkSession, root: str) -> DataFrame:
    """RAW to TRUSTED to REFINED for all eight tables; row count per table."""
    return lake_plan.lake_refresh(spark, root, fresh_dir(spark, "lake"))


def refresh_from_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Movie and feed tables and the star schema from raw CSV lines and logged API responses; rows per table."""
    return raw_refresh.refresh_from_raw_files(
        _t(spark, root, "credit_lines"), _t(spark, root, "api_responses"), fresh_dir(spark, "lake"))


def resume_lake_refresh(spark: SparkSession, root: str) -> DataFrame:
    """A refresh stopped after the TRUSTED tables, then restarted with the same arguments."""
    lake = fresh_dir(spark, "lake")
    lake_plan.refresh_tables(spark, root, lake, tables=lake_plan.TRUSTED_TABLES[:3])
    return lake_plan.lake_refresh(spark, root, lake)


def incremental_lake_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Weekly runs that each take in only the files landed since the last; new files and rows per run and table."""
    landed = {name: _t(spark, root, name) for name in lake_plan.INPUTS.values()}
    return incremental.weekly_refresh(landed, fresh_dir(spark, "lake"))


def reload_day_idempotent(spark: SparkSession, root: str) -> DataFrame:
    """The TRUSTED popular table after its latest day is loaded a second time."""
    path = f"{fresh_dir(spark, 'lake')}/TRUSTED/movies_populares"
    pages = _popular_pages(spark, root)
    write_dated(trusted.trusted_feed(pages), path)
    lake_plan.reload_day(spark, pages, path)
    return read_dated(spark, path).select(*TRUSTED_FEED_COLUMNS)


def catalog_register(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the lake, register it in the catalog and list every registered column."""
    lake_plan.lake_refresh(spark, root, fresh_dir(spark, "lake"))
    return lake_plan.registered_columns(spark)


def catalog_sql_views(spark: SparkSession, root: str) -> DataFrame:
    """The flagship question asked in SQL over the registered tables and the films view."""
    lake_plan.lake_refresh(spark, root, fresh_dir(spark, "lake"))
    lake_plan.define_films_view(spark)
    return lake_plan.focus_genre_share_sql(spark)
