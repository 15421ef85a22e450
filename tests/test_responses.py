"""API response validation and the declared page read, on made-up responses."""

from __future__ import annotations

import datetime as dt

from lakekit.sources import responses

T0 = dt.datetime(2025, 9, 3, 4, 0, 0)


def log_df(spark):
    # Response bodies below are made up for the test.
    rows = [
        ("filmes_populares", 1, T0, 200, '{"page": 1, "results": [{"id": 7, "title": "A", "genre_ids": [18]}], '
                                         '"total_pages": 9, "total_results": 170, "dates": {"minimum": "x"}}'),
        ("filmes_populares", 2, T0, 200, '{"page": 2, "results": [{"id": 8'),
        ("filmes_populares", 3, T0, 429, '{"status_code": 25, "status_message": "rate limit"}'),
        ("filmes_populares", 4, T0, 200, "  \n "),
        ("filmes_populares", 5, T0, 200, ""),
        ("filmes_populares", 6, T0, 200, '{"page": 6} trailing'),
        ("filmes_populares", 7, T0, 200, "[1, 2]"),
        ("lista_de_generos", 1, T0, 200, '{"genres": [{"id": 18, "name": "Drama"}]}'),
        ("filmes_populares", 2, T0, 200, '{"page": 2, "results": [{"id": 8'),
        ("filmes_populares", 8, T0, 200, '{"page": "eight", "results": null}'),
    ]
    return spark.createDataFrame(rows, "resource string, page int, requested_at timestamp, status int, body string")


def test_quarantine_reasons(spark):
    log = log_df(spark)
    got = sorted((r.page, r.reason) for r in responses.reject_corrupt_responses(log).collect())
    assert got == [(2, "malformed"), (2, "malformed"), (3, "status"), (4, "empty"), (5, "empty"),
                   (6, "malformed"), (7, "malformed")]
    assert responses.clean_responses(log).count() + len(got) == log.count()


def test_declared_page_read(spark):
    rows = {(r.resource, r.page): r for r in responses.scan_responses(log_df(spark)).collect()}
    assert rows[("filmes_populares", 1)].results_count == 1 and rows[("filmes_populares", 1)].total_pages == 9
    genre = rows[("lista_de_generos", None)]
    assert genre.results_count is None and genre.total_pages is None
    assert ("filmes_populares", None) in rows
