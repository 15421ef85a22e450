"""A refresh from raw lines and logged responses, on rows made up for the test, some deliberately corrupted."""

from __future__ import annotations

import datetime as dt
import json

from lakekit.plans.raw_refresh import refresh_from_raw_files
from lakekit.schemas import MOVIE_CSV_COLUMNS

LINES = "source_file string, line_no bigint, line string"
LOG = "resource string, page int, requested_at timestamp, status int, body string"
DAY = dt.datetime(2025, 9, 3, 12, tzinfo=dt.timezone.utc)


def _film(film_id, genres):
    return {"id": film_id, "title": "Dusk", "popularity": 1.5, "genre_ids": genres, "release_date": "2024-5-1",
            "vote_average": 7.0, "vote_count": 10}


def _credit(genres, runtime):
    return f"tt1|Dusk|Dusk|2024|{runtime}|{genres}|7.1|10|actor|Self|Ann|1980||actor,writer|tt1"


def test_bad_input_is_set_aside(spark, workdir):
    path = "/lake/RAW/Local/CSV/Movies/2025/9/3/movies_1.csv"
    lines = ["|".join(MOVIE_CSV_COLUMNS), _credit("Drama,War", 90), "tt2|too short", _credit("Drama", 95)]
    log = [
        ("filmes_populares", 1, DAY, 200, json.dumps({"page": 1, "results": [_film(1, [18, 99]), _film(2, [])]})),
        ("filmes_populares", 2, DAY, 200, '{"page": 2, "results": ['),
        ("filmes_populares", 3, DAY, 429, "{}"),
        ("lista_de_generos", 1, DAY, 200, json.dumps({"genres": [{"id": 18, "name": "Drama"}]})),
    ]
    lake = f"{workdir}/lake"
    result = refresh_from_raw_files(
        spark.createDataFrame([(path, i + 1, line) for i, line in enumerate(lines)], LINES), spark.createDataFrame(log, LOG), lake)
    assert dict(result.collect()) == {
        "movies": 6, "movies_populares": 2, "movies_cartaz": 0, "movies_generos": 1,  # two genres by two professions, and two
        "dim_tempo": 1, "dim_filme": 2, "fato_filme_popular": 2, "rejected_lines": 1, "rejected_files": 1}
    file, = spark.read.parquet(f"{lake}/QUARANTINE/files").collect()
    assert file.source_file.endswith("RAW/TMDB/JSON/2025/9/3/filmes_populares_2.json") and file.reason == "malformed"
    refused, = spark.read.parquet(f"{lake}/QUARANTINE/refused_requests").collect()
    assert (refused.page, refused.status) == (3, 429)


def test_nothing_landed(spark, workdir):
    result = refresh_from_raw_files(spark.createDataFrame([], LINES), spark.createDataFrame([], LOG), f"{workdir}/empty")
    rows = dict(result.collect())
    assert len(rows) == 9 and not any(rows.values())
