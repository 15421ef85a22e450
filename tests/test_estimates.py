"""Sketches and the regression against exact answers on the sample tables."""

from __future__ import annotations

import math

import numpy as np

import compare
from lakekit import jobs
from lakekit.plans import credits_sql, films_sql


def test_distinct_artist_sketch_within_five_percent(spark, data_dir):
    root = f"{data_dir}/odd"
    exact = dict(compare.duck(root).execute(credits_sql.EXACT_DISTINCT_ARTISTS_BY_GENRE).fetchall())
    got = {r.genre: r.artists for r in jobs.approx_distinct_artists_by_genre(spark, root).collect()}
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n


def test_runtime_quantiles_within_rank_error(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = compare.duck(root).execute(credits_sql.GENRE_TITLE_RUNTIMES).fetchall()
    by_genre = {}
    for g, r in rows:
        by_genre.setdefault(g, []).append(r)
    for row in jobs.approx_runtime_quantiles(spark, root).collect():
        values = sorted(by_genre[row.genre])
        n = len(values)
        assert row.titles == n
        slack = max(1, math.ceil(0.01 * n))
        for p, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack


def test_frequent_titles_report(spark, data_dir):
    root = f"{data_dir}/odd"
    counts = dict(compare.duck(root).execute(credits_sql.TITLE_ROW_COUNTS).fetchall())
    total = sum(counts.values())
    got = {r.title: r.rows for r in jobs.approx_frequent_titles(spark, root).collect()}
    for t, n in counts.items():
        if n >= 0.01 * total:
            assert t in got
        if n < 0.005 * total:
            assert t not in got
    for t, n in got.items():
        assert abs(n - counts[t]) <= 0.001 * total


def test_regression_matches_least_squares(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    xy = np.array(compare.duck(root).execute(films_sql.RATING_REGRESSION_INPUT).fetchall(), dtype=float)
    y, x = xy[:, 0], np.column_stack([np.ones(len(xy)), xy[:, 1], xy[:, 2]])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    r2 = 1 - np.sum((y - x @ beta) ** 2) / np.sum((y - y.mean()) ** 2)
    got = jobs.rating_regression(spark, root).first()
    assert got.n == len(xy)
    for a, b in ((got.intercept, beta[0]), (got.coef_log_votes, beta[1]), (got.coef_runtime, beta[2]), (got.r2, r2)):
        assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)


def test_regression_needs_three_rows(spark):
    films = spark.createDataFrame([(1, 5, 6.0, 90), (2, 7, 7.0, 100)], "id int, votes int, rating double, runtime int")
    row = jobs.films_plan.rating_regression(films).first()
    assert row.n == 2 and row.intercept is None and row.r2 is None
