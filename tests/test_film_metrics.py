"""Dashboard metrics on five films, with every expected row written out."""

from __future__ import annotations

import pytest

from lakekit.plans import films as plan

FILMS = [
    (1, "A", ["Drama"], 50.0, 100, 8.0, 120, 2020, 1),
    (2, "B", ["Action", "Romance"], 50.0, 0, 0.0, None, 2020, 1),  # as popular as the first, without votes
    (3, "C", [], 19.5, 50, 6.0, 90, None, None),
    (4, "D", ["Action"], None, None, None, 100, 2021, 12),
    (5, "E", ["drama"], 9.99, 10, 5.0, 80, 2021, 12),  # not the genre Drama: case counts
]


@pytest.fixture(scope="module")
def films(spark):
    return spark.createDataFrame(FILMS, "id int, title string, genres array<string>, popularity double, votes int, "
                                        "rating double, runtime int, year int, month int")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row])


def test_focus_genre_share(films):
    assert _rows(plan.focus_genre_share(films)) == [("focus", 2, 0.4, 100, 0.625, 4.0), ("other", 3, 0.6, 60, 0.375, 5.5)]


def test_focus_genre_runtime(films):
    assert _rows(plan.focus_genre_runtime(films)) == [(2, 3, 120.0, 90.0, 30.0)]
    assert _rows(plan.focus_genre_runtime(films, n=2)) == [(2, 0, 120.0, None, None)]


def test_average_rating(films):
    assert _rows(plan.average_rating(films)) == [(5, 4.75, 7.1875, pytest.approx(19 / 3))]
    assert _rows(plan.average_rating(films.where("votes = 0"))) == [(1, 0.0, None, None)]


def test_votes_per_movie(films):
    assert _rows(plan.votes_per_movie(films)) == [(1, "A", 100), (2, "B", 0), (3, "C", 50), (4, "D", None), (5, "E", 10)]


def test_genre_distribution(films):
    assert _rows(plan.genre_distribution(films)) == [
        (None, 1, 0.2, 50, 6.0), ("Action", 2, 0.4, 0, 0.0), ("Drama", 1, 0.2, 100, 8.0),
        ("Romance", 1, 0.2, 0, 0.0), ("drama", 1, 0.2, 10, 5.0)]


def test_top_popular(films):
    ranked = [(1, 1, "A", 50.0, 100, 8.0), (2, 2, "B", 50.0, 0, 0.0), (3, 3, "C", 19.5, 50, 6.0),
              (4, 5, "E", 9.99, 10, 5.0), (5, 4, "D", None, None, None)]
    assert _rows(plan.top_popular(films)) == ranked
    assert _rows(plan.top_popular(films, k=1)) == ranked[:1]


def test_metrics_by_period(films):
    assert _rows(plan.metrics_by_period(films)) == [(None, None, 1, 50, 19.5), (2020, 1, 2, 100, 50.0), (2021, 12, 2, 10, 9.99)]


def test_metrics_by_language(spark, films):
    popular = spark.createDataFrame(
        [(1, "en"), (1, "pt"), (2, "en"), (2, "en"), (3, None), (4, "en"), (4, None), (5, None)], "id int, original_language string")
    assert _rows(plan.metrics_by_language(films, popular)) == [
        (None, 2, 60, pytest.approx(14.745)), ("en", 2, 0, 50.0), ("pt", 1, 100, 50.0)]


def test_metrics_by_popularity_band(films):
    assert _rows(plan.metrics_by_popularity_band(films)) == [
        (None, 1, None, None), (0.0, 1, 10, 9.99), (10.0, 1, 50, 19.5), (50.0, 2, 100, 50.0)]
