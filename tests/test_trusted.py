"""TRUSTED builders on hand-built credits and pages: explode products, typing and lineage."""

from __future__ import annotations

import datetime as dt

from lakekit import schemas
from lakekit.operators.generate import product_size
from lakekit.plans import star, trusted
from lakekit.plans.films import films_view, focus_genre_share


def credit(**kw):
    row = {c: None for c in schemas.MOVIE_CSV_COLUMNS}
    row.update(id="tt1", tituloPincipal="T", nomeArtista="A", genero="Drama", generoArtista="actor",
               profissao="actor", titulosMaisConhecidos="tt2", tempoMinutos="90")
    row.update(kw)
    return tuple(row[c] for c in schemas.MOVIE_CSV_COLUMNS) + ("/lake/RAW/Local/CSV/Movies/2025/9/3/m.csv",)


CREDIT_SCHEMA = ", ".join(f"{c} string" for c in schemas.MOVIE_CSV_COLUMNS) + ", source_file string"


def test_list_product(spark):
    rows = [
        credit(genero="Drama,Romance, War", profissao="actor,writer,producer", titulosMaisConhecidos="a,b,c,d"),
        credit(genero=None),
        credit(genero="a, b,", generoArtista="actor,actress"),
    ]
    raw = spark.createDataFrame(rows, CREDIT_SCHEMA)
    movies = trusted.trusted_movies(raw)
    assert movies.count() == 36 + 0 + 3 * 2
    assert raw.select(product_size(schemas.MOVIE_LIST_COLUMNS)).rdd.map(lambda r: r[0]).sum() == 42
    assert sorted(r.genero for r in movies.where("id = 'tt1' and generoArtista = 'actress'").collect()) == ["", "a", "b"]


def test_series_keeps_artist_category(spark):
    cols = schemas.SERIES_CSV_COLUMNS
    row = {c: None for c in cols}
    row.update(id="tt9", tituloPincipal="S", nomeArtista="A", genero="Drama", generoArtista="actor,actress",
               profissao="actor", titulosMaisConhecidos="tt1", anoTermino="\\N", anoLancamento=" 2001 ")
    raw = spark.createDataFrame([tuple(row[c] for c in cols)], ", ".join(f"{c} string" for c in cols))
    out = trusted.trusted_series(raw).collect()
    assert len(out) == 1 and out[0].generoArtista == "actor,actress"
    assert out[0].anoTermino is None and out[0].anoLancamento == 2001
    assert trusted.trusted_series(raw).columns[:6] == [
        "id", "tituloPrincipal", "tituloOriginal", "anoLancamento", "anoTermino", "tempoMinutos"]


def _film(fid, title, genre_ids, popularity=1.0, release="2025-01-02", votes=5, rating=6.0):
    return {"adult": False, "backdrop_path": None, "genre_ids": genre_ids, "id": fid, "original_language": "en",
            "original_title": title, "overview": "", "popularity": popularity, "poster_path": None,
            "release_date": release, "title": title, "video": False, "vote_average": rating, "vote_count": votes}


def pages_df(spark, pages):
    schema = "source_file string, page int, results array<struct<" + ", ".join(
        f"{f.name}: {f.dataType.simpleString()}" for f in schemas.FILM_FIELDS) + ">>"
    return spark.createDataFrame(pages, schema)


def test_feed_flattening_and_lineage(spark):
    pages = pages_df(spark, [
        ("/lake/RAW/TMDB/JSON/2025/9/3/filmes_populares_1.json", 1, [
            _film(1, "A", [18, 18]), _film(2, "B", []), _film(3, "C", None), _film(4, "D", [99], release="2024-02-30"),
        ]),
        ("/lake/RAW/TMDB/JSON/2025/10/1/filmes_populares_1.json", 1, [_film(1, "A", [10749], release="2025-9-3")]),
        ("/lake/RAW/TMDB/JSON/backfill/2025-10-02/filmes_populares_1.json", 1, None),
        ("/lake/RAW/TMDB/JSON/backfill/2025-10-03/filmes_populares_2.json", 2, [_film(5, "E", [18])]),
    ])
    rows = trusted.trusted_feed(pages).collect()
    assert sorted((r.id, r.genre_id, r.ano_raw, r.mes_raw, r.dia_raw) for r in rows) == sorted([
        (1, 18, 2025, 9, 3), (1, 18, 2025, 9, 3), (4, 99, 2025, 9, 3), (1, 10749, 2025, 10, 1), (5, 18, None, None, None),
    ])
    dates = {(r.id, r.genre_id): r.release_date for r in rows}
    assert dates[(4, 99)] is None and dates[(1, 10749)] == dt.date(2025, 9, 3)
    assert trusted.trusted_feed(pages).columns == schemas.TRUSTED_FEED_COLUMNS


def test_star_and_flagship_on_edge_rows(spark):
    pages = pages_df(spark, [
        ("/lake/RAW/TMDB/JSON/2025/9/3/p_1.json", 1, [
            _film(1, "Love", [18, 10749], popularity=9.0, votes=10, rating=7.0),
            _film(1, "Love", [18, 10749], popularity=9.5, votes=12, rating=7.0),
            _film(2, "Namesake", [19], popularity=5.0, votes=0, rating=0.0, release=""),
            _film(3, "nomatch", [28], popularity=4.0),
        ]),
    ])
    genres = spark.createDataFrame([(18, "Drama"), (10749, "Romance"), (28, "Action")], "genre_id int, genre_name string")
    credits = spark.createDataFrame([
        credit(id="tt1", tituloPincipal="Love", tempoMinutos="100"),
        credit(id="tt2", tituloPincipal="Namesake", tempoMinutos="90", genero="\\N"),
        credit(id="tt3", tituloPincipal="Namesake", tempoMinutos="120"),
        credit(id="tt4", tituloPincipal="NOMATCH", tempoMinutos="80"),
    ], CREDIT_SCHEMA)
    popular = trusted.trusted_feed(pages)
    runtimes = star.title_runtimes_from_credits(credits)
    fact = star.fact_popular(popular, runtimes)
    assert sorted((r.id_filme, r.contagem_votos, r.duracao_minutos) for r in fact.collect()) == [
        (1, 10, 100), (1, 12, 100), (2, 0, 90), (2, 0, 120)]
    assert sorted((r.id_filme, r.duracao_minutos) for r in star.fact_popular(popular, runtimes, "max").collect()) == [
        (1, 100), (1, 100), (2, 120)]
    dim_movie = star.dim_movie(popular, genres)
    assert dim_movie.where("id_filme = 2").collect()[0].genero is None
    dim_time = star.dim_time(popular)
    assert [tuple(r) for r in dim_time.where("id_data = 2").collect()] == [(2, None, None)]
    films = films_view(dim_movie, dim_time, fact)
    by_id = {r.id: r for r in films.collect()}
    assert set(by_id) == {1, 2}
    assert by_id[1].genres == ["Drama", "Romance"] and by_id[1].votes == 12 and by_id[1].popularity == 9.5
    assert by_id[2].genres == [] and by_id[2].runtime == 120 and by_id[2].year is None
    share = {r.group_name: r for r in focus_genre_share(films).collect()}
    assert share["focus"].films == 1 and share["other"].films == 1
    assert share["focus"].film_share + share["other"].film_share == 1.0
    assert share["focus"].vote_share == 1.0 and share["other"].votes == 0


def test_flagship_on_empty_population(spark):
    empty = spark.createDataFrame([], "id int, title string, genres array<string>, popularity double, votes int, "
                                      "rating double, runtime int, year int, month int")
    rows = {r.group_name: r for r in focus_genre_share(empty).collect()}
    assert set(rows) == {"focus", "other"}
    assert rows["focus"].films == 0 and rows["focus"].votes == 0 and rows["focus"].vote_share is None
    assert rows["other"].mean_rating is None


def test_keep_empty_and_null_token_options(spark):
    raw = spark.createDataFrame([credit(genero=None), credit(genero="\\N, Drama", personagem="\\N")], CREDIT_SCHEMA)
    assert trusted.trusted_movies(raw).count() == 2
    kept = trusted.trusted_movies(raw, keep_empty=True)
    assert kept.count() == 3 and kept.where("genero IS NULL").count() == 1
    cleaned = trusted.trusted_movies(raw, null_token="\\N").collect()
    assert sorted((r.genero or "", r.personagem) for r in cleaned) == [("", None), ("Drama", None)]
