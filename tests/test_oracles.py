"""Every job that SQL can state is compared with independent DuckDB SQL over the same landed tables."""

from __future__ import annotations

import pytest

import compare
from lakekit import jobs
from lakekit.plans import breakdown, collaborations_sql, credits_sql, feeds_sql, films_sql, genre_history, titles, trusted_sql

CASES = {
    "trusted_movies": trusted_sql.TRUSTED_MOVIES,
    "trusted_series": trusted_sql.TRUSTED_SERIES,
    "trusted_popular": trusted_sql.TRUSTED_POPULAR,
    "trusted_now_playing": trusted_sql.TRUSTED_NOW_PLAYING,
    "trusted_genres": trusted_sql.TRUSTED_GENRES,
    "dim_time": trusted_sql.DIM_TIME,
    "dim_movie": trusted_sql.DIM_MOVIE,
    "fact_popular": trusted_sql.FACT_POPULAR,
    "fact_popular_max_runtime": trusted_sql.FACT_POPULAR_MAX_RUNTIME,
    "films_view": trusted_sql.FILMS_VIEW,
    "focus_genre_share": films_sql.FOCUS_GENRE_SHARE,
    "focus_genre_runtime": films_sql.FOCUS_GENRE_RUNTIME,
    "average_rating": films_sql.AVERAGE_RATING,
    "votes_per_movie": films_sql.VOTES_PER_MOVIE,
    "genre_distribution": films_sql.GENRE_DISTRIBUTION,
    "top_popular": films_sql.TOP_POPULAR,
    "metrics_by_period": films_sql.METRICS_BY_PERIOD,
    "metrics_by_language": films_sql.METRICS_BY_LANGUAGE,
    "metrics_by_popularity_band": films_sql.METRICS_BY_POPULARITY_BAND,
    "dashboard_summary": films_sql.DASHBOARD_SUMMARY,
    "rating_regression": films_sql.RATING_REGRESSION,
    "artist_filmography": credits_sql.ARTIST_FILMOGRAPHY,
    "top_cast_by_votes": credits_sql.TOP_CAST_BY_VOTES,
    "cast_size_per_title": credits_sql.CAST_SIZE_PER_TITLE,
    "genre_runtime_stats": credits_sql.GENRE_RUNTIME_STATS,
    "genre_pair_cooccurrence": credits_sql.GENRE_PAIR_COOCCURRENCE,
    "profession_counts": credits_sql.PROFESSION_COUNTS,
    "known_for_resolution": credits_sql.KNOWN_FOR_RESOLUTION,
    "series_run_length": credits_sql.SERIES_RUN_LENGTH,
    "cast_age_at_release": credits_sql.CAST_AGE_AT_RELEASE,
    "decade_genre_trend": credits_sql.DECADE_GENRE_TREND,
    "namesake_titles": credits_sql.NAMESAKE_TITLES,
    "credit_dedup": credits_sql.CREDIT_DEDUP,
    "credit_relanding_report": credits_sql.CREDIT_RELANDING_REPORT,
    "artist_hops_from_title": credits_sql.ARTIST_HOPS_FROM_TITLE,
    "costar_components": credits_sql.COSTAR_COMPONENTS,
    "data_quality_report": credits_sql.DATA_QUALITY_REPORT,
    "csv_infer_types": credits_sql.CSV_INFER_TYPES,
    "film_daily_readings": feeds_sql.FILM_DAILY_READINGS,
    "popularity_movers": feeds_sql.POPULARITY_MOVERS,
    "new_films_per_day": feeds_sql.NEW_FILMS_PER_DAY,
    "feed_overlap": feeds_sql.FEED_OVERLAP,
    "now_playing_window_check": feeds_sql.NOW_PLAYING_WINDOW_CHECK,
    "page_repeats": feeds_sql.PAGE_REPEATS,
    "page_completeness": feeds_sql.PAGE_COMPLETENESS,
    "language_share_by_day": feeds_sql.LANGUAGE_SHARE_BY_DAY,
    "film_current_upsert": feeds_sql.FILM_CURRENT_UPSERT,
    "film_vote_history": feeds_sql.FILM_VOTE_HISTORY,
    "focus_share_by_day": feeds_sql.FOCUS_SHARE_BY_DAY,
    "late_files_report": feeds_sql.LATE_FILES_REPORT,
    "batch_date": feeds_sql.BATCH_DATE,
    "unknown_genre_ids": feeds_sql.UNKNOWN_GENRE_IDS,
    "genre_lookup_changes": feeds_sql.GENRE_LOOKUP_CHANGES,
    "title_match_report": feeds_sql.TITLE_MATCH_REPORT,
    "rating_consistency": feeds_sql.RATING_CONSISTENCY,
    "title_join_fanout": feeds_sql.TITLE_JOIN_FANOUT,
    "preview_rows": feeds_sql.PREVIEW_ROWS,
    "unify_sources": feeds_sql.UNIFY_SOURCES,
    "reject_corrupt_responses": feeds_sql.REJECT_CORRUPT_RESPONSES,
    "json_scan_responses": feeds_sql.JSON_SCAN_RESPONSES,
    "csv_scan_credit_lines": feeds_sql.CSV_SCAN_CREDIT_LINES,
    "reject_corrupt_credit_lines": feeds_sql.REJECT_CORRUPT_CREDIT_LINES,
    "land_feed_pages": feeds_sql.LAND_FEED_PAGES,
    "land_credit_files": feeds_sql.LAND_CREDIT_FILES,
    "series_genre_distribution": credits_sql.SERIES_GENRE_DISTRIBUTION,
    "feed_rank_drift": feeds_sql.FEED_RANK_DRIFT,
    "artist_collaborations_top": collaborations_sql.ARTIST_COLLABORATIONS_TOP,
    "cast_overlap_between_titles": collaborations_sql.CAST_OVERLAP_BETWEEN_TITLES,
    "film_credit_crosswalk": feeds_sql.FILM_CREDIT_CROSSWALK,
    "pages_to_refetch": feeds_sql.PAGES_TO_REFETCH,
    "film_genres_as_known": genre_history.FILM_GENRES_AS_KNOWN,
    "film_loss_report": titles.FILM_LOSS_REPORT,
    "credit_breakdown": breakdown.CREDIT_BREAKDOWN,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, compare.duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sample, name):
    root, con = sample
    got = compare.rows_of_spark(getattr(jobs, name)(spark, root))
    want = compare.rows_of_duck(con, CASES[name])
    assert compare.same_rows(got, want), compare.diff(got, want)
