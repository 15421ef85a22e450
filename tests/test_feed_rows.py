"""Feed and lookup jobs on a few built rows, with every expected row written out."""

from __future__ import annotations

import datetime as dt
import json
import os

from lakekit.plans import feeds, trusted
from lakekit.sources.files import json_scan_inferred

DAY = "/lake/RAW/TMDB/JSON/{}/filmes_populares_1.json"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row])


def test_batch_date_is_the_earliest_by_number(spark):
    files = spark.createDataFrame([(DAY.format("2025/10/1"),), (DAY.format("2025/9/30"),), ("/elsewhere/x.json",), (None,)],
                                  "source_file string")
    assert _rows(feeds.batch_date(files, "popular_pages")) == [("popular_pages", 2025, 9, 30)]
    undated = files.where("source_file like '/else%'")
    assert _rows(feeds.batch_date(undated, "genre_lists")) == [("genre_lists", None, None, None)]


def test_trusted_genres_keeps_every_listing(spark):
    docs = spark.createDataFrame(
        [(DAY.format("2025/9/1"), [(18, "Drama"), (35, " comédia ")]), (DAY.format("2025/9/2"), [(18, "Drama")]),
         ("/elsewhere/x.json", [(18, None)]), (DAY.format("2025/9/3"), []), (DAY.format("2025/9/4"), None)],
        "source_file string, genres array<struct<id: int, name: string>>")
    assert _rows(trusted.trusted_genres(docs)) == [
        (18, None, "/elsewhere/x.json", None, None, None),
        (18, "Drama", DAY.format("2025/9/1"), 2025, 9, 1), (18, "Drama", DAY.format("2025/9/2"), 2025, 9, 2),
        (35, " comédia ", DAY.format("2025/9/1"), 2025, 9, 1)]


def test_preview_order(spark):
    rows = [(2, "b", 18, 7.0, "f"), (1, "a", None, 7.0, "f"), (1, "a", 35, 7.0, "f"), (1, "a", 18, 7.0, "g"),
            (1, "a", 18, 7.0, "f"), (9, "z", 18, None, "f"), (8, "y", 18, 9.0, None)]
    popular = spark.createDataFrame(rows, "id int, title string, genre_id int, popularity double, source_file string")
    want = [rows[6], rows[4], rows[3], rows[2], rows[1]]
    assert _rows(feeds.preview_rows(popular)) == [(i + 1, *row) for i, row in enumerate(want)]


def test_unified_sources(spark):
    credit = "id string, tituloPrincipal string, anoLancamento int, genero string, notaMedia double, numeroVotos int"
    movies = spark.createDataFrame([("tt1", "A", 2001, "\\N", 7.5, 10)] * 2 + [("tt2", None, None, None, None, None)] * 2, credit)
    series = spark.createDataFrame([("tt1", "A", 2001, "Drama", 7.5, 10)], credit)
    feed = "id int, title string, release_date date, genre_id int, vote_average double, vote_count int"
    popular = spark.createDataFrame([(1, "A", dt.date(2024, 5, 6), 18, 6.5, 3), (1, "A", dt.date(2024, 7, 8), 18, 6.5, 3),
                                     (2, "B", None, 99, None, None)], feed)
    playing = spark.createDataFrame([(1, "A", dt.date(2024, 5, 6), 35, 6.5, 3)], feed)
    lookup = spark.createDataFrame([(18, "Drama"), (35, "Comedy"), (35, "Humour")], "genre_id int, genre_name string")
    assert _rows(feeds.unify_sources(movies, series, popular, playing, lookup)) == [
        ("movies_csv", "tt1", "A", 2001, "\\N", 7.5, 10),
        ("movies_csv", "tt2", None, None, None, None, None),
        ("now_playing_api", "1", "A", 2024, "Comedy", 6.5, 3),
        ("now_playing_api", "1", "A", 2024, "Humour", 6.5, 3),
        ("popular_api", "1", "A", 2024, "Drama", 6.5, 3),
        ("popular_api", "2", "B", None, None, None, None),
        ("series_csv", "tt1", "A", 2001, "Drama", 7.5, 10)]


def test_inferred_json_schema_is_nested(spark, workdir):
    with open(os.path.join(workdir, "filmes_populares_1.json"), "w") as f:
        json.dump({"page": 1, "results": [{"id": 5, "title": "A", "genre_ids": [18]}, {"id": 6, "popularity": 1.5}]}, f, indent=2)
    pages = json_scan_inferred(spark, workdir, "filmes_populares")
    assert dict(pages.dtypes) == {
        "page": "bigint", "results": "array<struct<genre_ids:array<bigint>,id:bigint,popularity:double,title:string>>"}
    assert pages.selectExpr("page", "size(results)").collect() == [(1, 2)]


def test_window_check_counts_missing_results_as_none(spark):
    """Pages without results have no entries, with and without ANSI mode."""
    pages = spark.createDataFrame(
        [("a", ("2025-01-01", "2025-01-31"), [("2025-1-5",), ("2025-02-01",), (None,)]), ("b", ("2025-01-01", "2025-01-31"), None)],
        "source_file string, dates struct<minimum: string, maximum: string>, results array<struct<release_date: string>>")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    for mode in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", mode)
        try:
            assert _rows(feeds.now_playing_window_check(pages)) == [("a", 3, 1, 1, 1), ("b", 0, 0, 0, 0)]
        finally:
            spark.conf.set("spark.sql.ansi.enabled", ansi)


def test_titles_that_a_film_and_an_id_share_twice_count_once(spark):
    popular = spark.createDataFrame([(1, "A", 5.0), (1, "B", 6.0), (2, "A", None), (3, "C", 1.0), (3, None, 2.0), (None, "A", 9.0)],
                                    "id int, title string, vote_average double")
    credits = spark.createDataFrame([("A", "x", 4.0), ("B", "x", 3.0), ("B", "y", None), ("A", "z", 8.0), ("A", "z", 7.0)],
                                    "tituloPrincipal string, credit_id string, notaMedia double")
    assert _rows(feeds.rating_consistency(popular, credits)) == [
        (1, "x", 6.0, 4.0, 2.0), (1, "y", 6.0, None, None), (1, "z", 6.0, 8.0, -2.0), (2, "x", None, 4.0, None), (2, "z", None, 8.0, None)]
    assert _rows(feeds.title_match_report(popular, credits.select("tituloPrincipal", "credit_id").distinct()).where("id is not null")) == [
        (1, "B", True, True, 3), (2, "A", True, True, 2), (3, "C", False, False, 0)]
