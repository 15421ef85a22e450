"""Distinct films of every span of days against exact counts."""

from __future__ import annotations

import pytest

import compare
from lakekit import jobs
from lakekit.plans.trusted_sql import path_day

EXACT = f"""
WITH e AS (SELECT {path_day('source_file')} AS day, unnest(results) AS f FROM popular_pages),
g AS (SELECT day, f.id AS id, 'all' AS dimension, NULL AS value FROM e
      UNION SELECT day, f.id, 'language', f.original_language FROM e
      UNION SELECT day, f.id, 'genre', CAST(unnest(f.genre_ids) AS VARCHAR) FROM e),
days AS (SELECT DISTINCT day FROM g WHERE id IS NOT NULL AND day IS NOT NULL)
SELECT a.day, b.day, dimension, value, count(DISTINCT id) AS films
FROM days a JOIN days b ON a.day <= b.day JOIN g ON g.day BETWEEN a.day AND b.day
WHERE id IS NOT NULL AND (dimension <> 'genre' OR value IS NOT NULL) GROUP BY ALL
"""


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_estimates_are_near_exact_counts(spark, data_dir, sample):
    exact = {row[:4]: row[4] for row in compare.duck(f"{data_dir}/{sample}").execute(EXACT).fetchall()}
    got = {tuple(row)[:4]: row["films"] for row in jobs.films_in_day_spans(spark, f"{data_dir}/{sample}").collect()}
    assert got.keys() == exact.keys() and exact
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())
