"""The refresh from RAW zone files equals the refresh from the landed tables."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from lakekit.plans import lake
from lakekit.schemas import MOVIE_CSV_COLUMNS, SERIES_CSV_COLUMNS
from lakekit.sources.files import read_landed


def _write_csv(df, columns, folder):
    (df.select(*columns).coalesce(2).write.option("header", True).option("sep", "|").option("quote", '"')
     .option("escape", '"').csv(folder))


def _write_docs(rows, raw_root, fields):
    for row in rows:
        rel = row.source_file.split("/RAW/", 1)[1]
        path = os.path.join(raw_root, "RAW", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        doc = {f: (row[f] if not hasattr(row[f], "__iter__") or isinstance(row[f], str) or row[f] is None
                   else [r.asDict(recursive=True) for r in row[f]]) for f in fields}
        with open(path, "w", encoding="utf-8") as out:
            json.dump(doc, out, indent=4, ensure_ascii=False)


def test_refresh_from_raw_files(spark, data_dir, workdir):
    root = f"{data_dir}/sf0.001"
    raw = os.path.join(workdir, "landing")
    _write_csv(read_landed(spark, root, "movie_credits"), MOVIE_CSV_COLUMNS, f"{raw}/RAW/Local/CSV/Movies/2025/9/15")
    _write_csv(read_landed(spark, root, "series_credits"), SERIES_CSV_COLUMNS, f"{raw}/RAW/Local/CSV/Series/2025/9/15")
    page_fields = ["page", "results", "total_pages", "total_results"]
    _write_docs(read_landed(spark, root, "popular_pages").collect(), raw, page_fields)
    _write_docs(read_landed(spark, root, "now_playing_pages").collect(), raw, page_fields)
    _write_docs(read_landed(spark, root, "genre_lists").collect(), raw, ["genres"])

    from_tables = {r.table_name: r.rows for r in lake.lake_refresh(spark, root, f"{workdir}/a").collect()}
    from_raw = {r.table_name: r.rows for r in lake.lake_refresh(spark, raw, f"{workdir}/b", source="raw").collect()}
    assert from_raw == from_tables
    for t in ("movies", "dim_filme", "fato_filme_popular", "dim_tempo"):
        a = lake.read_table(spark, f"{workdir}/a", t)
        b = lake.read_table(spark, f"{workdir}/b", t)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, t
    popular = lake.read_table(spark, f"{workdir}/b", "movies_populares")
    assert popular.where(F.col("source_file").endswith(".json")).count() == popular.count()


def test_bad_lines_and_files_go_to_quarantine(spark, workdir):
    """A short line, a file with another delimiter and a cut-off page are set aside; everything else is loaded."""
    movies = f"{workdir}/RAW/Local/CSV/Movies/2025/9/1"
    series = f"{workdir}/RAW/Local/CSV/Series/2025/9/1"
    pages = f"{workdir}/RAW/TMDB/JSON/2025/9/1"
    # Made-up credits and pages for the test, three of them deliberately damaged.
    credit = "tt1|T|T|2001|90|Drama|7.5|10|actor|X|A|1950|\\N|actor|tt2"
    film = {"id": 1, "title": "T", "popularity": 2.0, "vote_count": 3, "genre_ids": [18]}
    files = {
        f"{movies}/a.csv": "\n".join(["|".join(MOVIE_CSV_COLUMNS), credit, "tt3|short line"]),
        f"{movies}/b.csv": "\n".join([",".join(MOVIE_CSV_COLUMNS), credit.replace("|", ",")]),
        f"{series}/a.csv": "|".join(SERIES_CSV_COLUMNS) + "\n",
        f"{pages}/filmes_populares_1.json": json.dumps({"page": 1, "results": [film]}, indent=1),
        f"{pages}/filmes_populares_2.json": '{"page": 2, "results": [{"id": 2',
        f"{pages}/filmes_em_cartaz_1.json": json.dumps({"page": 1, "results": []}),
        f"{pages}/lista_de_generos_1.json": json.dumps({"genres": [{"id": 18, "name": "Drama"}]}),
    }
    for path, text in files.items():
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as out:
            out.write(text)
    rows = {r.table_name: r.rows for r in lake.lake_refresh(spark, workdir, f"{workdir}/lake", source="raw").collect()}
    assert rows["movies"] == 1 and rows["series"] == 0 and rows["movies_populares"] == 1 and rows["fato_filme_popular"] == 1

    def rejected(table):
        found = lake.read_quarantine(spark, f"{workdir}/lake", table).collect()
        return sorted((r.source_file.rsplit("/", 1)[1], r.reason, r.line) for r in found)

    assert rejected("movies") == [("a.csv", "fields", "tt3|short line"),
                                  ("b.csv", "header", ",".join(MOVIE_CSV_COLUMNS)), ("b.csv", "header", credit.replace("|", ","))]
    assert rejected("movies_populares") == [("filmes_populares_2.json", "malformed", None)]
    assert rejected("series") == rejected("movies_cartaz") == rejected("movies_generos") == []
