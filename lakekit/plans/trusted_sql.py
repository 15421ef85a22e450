"""DuckDB SQL stating what the TRUSTED tables, the star schema and the films view hold.

Each constant is a complete query over the landed tables registered as views under their names
(``movie_credits``, ``popular_pages``, ...). The SQL is written independently of the Spark plans (window
ranking instead of struct maxima, lateral ``unnest`` instead of ``explode``) and is used to test them.
"""

from __future__ import annotations


def int_rule(x: str) -> str:
    """SQL of the strict int rule: trimmed, optionally signed digits within 32 bits, else NULL."""
    return f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN try_cast(trim({x}) AS INTEGER) END)"


def double_rule(x: str) -> str:
    """SQL of the strict decimal rule."""
    return (f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN try_cast(trim({x}) AS DOUBLE) END)")


def date_rule(x: str) -> str:
    """SQL of the strict date rule: yyyy-M-d with 1-2 digit month and day, naming a real date."""
    pat = "'^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$'"
    return (f"(CASE WHEN regexp_matches({x}, {pat}) THEN try_cast(printf('%s-%02d-%02d', "
            f"regexp_extract({x}, {pat}, 1), CAST(regexp_extract({x}, {pat}, 2) AS INTEGER), "
            f"CAST(regexp_extract({x}, {pat}, 3) AS INTEGER)) AS DATE) END)")


FEED_SEGMENT = "'RAW/TMDB/JSON/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/'"


def path_part(x: str, i: int, segment: str = FEED_SEGMENT) -> str:
    return f"(CASE WHEN regexp_matches({x}, {segment}) THEN CAST(regexp_extract({x}, {segment}, {i}) AS INTEGER) END)"


def path_day(x: str, segment: str = FEED_SEGMENT) -> str:
    return (f"(CASE WHEN regexp_matches({x}, {segment}) THEN try_cast(printf('%s-%02d-%02d', "
            f"regexp_extract({x}, {segment}, 1), CAST(regexp_extract({x}, {segment}, 2) AS INTEGER), "
            f"CAST(regexp_extract({x}, {segment}, 3) AS INTEGER)) AS DATE) END)")


SPLIT = r"',\s*'"


def _typed_credits(table: str, series: bool) -> str:
    end = f"{int_rule('anoTermino')} AS anoTermino, " if series else ""
    return (
        f"SELECT id, tituloPincipal AS tituloPrincipal, tituloOriginal, {int_rule('anoLancamento')} AS anoLancamento, "
        f"{end}{int_rule('tempoMinutos')} AS tempoMinutos, genero, {double_rule('notaMedia')} AS notaMedia, "
        f"{int_rule('numeroVotos')} AS numeroVotos, generoArtista, personagem, nomeArtista, "
        f"{int_rule('anoNascimento')} AS anoNascimento, {int_rule('anoFalecimento')} AS anoFalecimento, "
        f"profissao, titulosMaisConhecidos FROM {table}"
    )


# The TRUSTED movies table: typed credits times the product of their four lists.
TRUSTED_MOVIES = f"""
WITH t AS ({_typed_credits('movie_credits', False)})
SELECT t.id, t.tituloPrincipal, t.tituloOriginal, t.anoLancamento, t.tempoMinutos, g.genero, t.notaMedia,
       t.numeroVotos, a.generoArtista, t.personagem, t.nomeArtista, t.anoNascimento, t.anoFalecimento,
       p.profissao, k.titulosMaisConhecidos
FROM t,
     unnest(string_split_regex(t.genero, {SPLIT})) AS g(genero),
     unnest(string_split_regex(t.generoArtista, {SPLIT})) AS a(generoArtista),
     unnest(string_split_regex(t.profissao, {SPLIT})) AS p(profissao),
     unnest(string_split_regex(t.titulosMaisConhecidos, {SPLIT})) AS k(titulosMaisConhecidos)
"""

# The TRUSTED series table: generoArtista stays one value.
TRUSTED_SERIES = f"""
WITH t AS ({_typed_credits('series_credits', True)})
SELECT t.id, t.tituloPrincipal, t.tituloOriginal, t.anoLancamento, t.anoTermino, t.tempoMinutos, g.genero,
       t.notaMedia, t.numeroVotos, t.generoArtista, t.personagem, t.nomeArtista, t.anoNascimento,
       t.anoFalecimento, p.profissao, k.titulosMaisConhecidos
FROM t,
     unnest(string_split_regex(t.genero, {SPLIT})) AS g(genero),
     unnest(string_split_regex(t.profissao, {SPLIT})) AS p(profissao),
     unnest(string_split_regex(t.titulosMaisConhecidos, {SPLIT})) AS k(titulosMaisConhecidos)
"""


def trusted_feed_sql(table: str) -> str:
    """SQL of the TRUSTED feed rows of one landed page table (film by genre id, typed date, lineage)."""
    return f"""
SELECT r.adult, r.backdrop_path, r.id, r.original_language, r.original_title, r.overview, r.popularity,
       r.poster_path, {date_rule('r.release_date')} AS release_date, r.title, r.video, r.vote_average, r.vote_count,
       gid AS genre_id, source_file,
       {path_part('source_file', 1)} AS ano_raw, {path_part('source_file', 2)} AS mes_raw,
       {path_part('source_file', 3)} AS dia_raw
FROM (SELECT source_file, unnest(results) AS r FROM {table}) e, unnest(e.r.genre_ids) AS u(gid)
"""


TRUSTED_POPULAR = trusted_feed_sql("popular_pages")
TRUSTED_NOW_PLAYING = trusted_feed_sql("now_playing_pages")

# The TRUSTED genre lookup with lineage.
TRUSTED_GENRES = f"""
SELECT g.id AS genre_id, g.name AS genre_name, source_file,
       {path_part('source_file', 1)} AS ano_raw, {path_part('source_file', 2)} AS mes_raw,
       {path_part('source_file', 3)} AS dia_raw
FROM (SELECT source_file, unnest(genres) AS g FROM genre_lists)
"""

_MOVIE_ROWS = "genero IS NOT NULL AND generoArtista IS NOT NULL AND profissao IS NOT NULL AND titulosMaisConhecidos IS NOT NULL"

# Shared building blocks of the star schema, as CTEs.
STAR_CTES = f"""
tp AS ({TRUSTED_POPULAR}),
lookup AS (SELECT DISTINCT g.id AS genre_id, g.name AS genre_name FROM (SELECT unnest(genres) AS g FROM genre_lists)),
dim_tempo AS (SELECT DISTINCT id AS id_data, CAST(year(release_date) AS INTEGER) AS ano_lancamento,
                     CAST(month(release_date) AS INTEGER) AS mes_lancamento FROM tp),
dim_filme AS (SELECT DISTINCT tp.title AS titulo_filme, lookup.genre_name AS genero, tp.popularity AS popularidade,
                     tp.id AS id_filme FROM tp LEFT JOIN lookup ON tp.genre_id = lookup.genre_id),
runtimes AS (SELECT DISTINCT tituloPincipal AS tituloPrincipal, {int_rule('tempoMinutos')} AS tempoMinutos
             FROM movie_credits WHERE {_MOVIE_ROWS}),
fact AS (SELECT DISTINCT tp.id AS id_data, tp.id AS id_filme, tp.vote_average AS media_votos,
                tp.vote_count AS contagem_votos, runtimes.tempoMinutos AS duracao_minutos
         FROM tp JOIN runtimes ON tp.title = runtimes.tituloPrincipal WHERE runtimes.tempoMinutos IS NOT NULL)
"""

DIM_TIME = f"WITH {STAR_CTES} SELECT * FROM dim_tempo"
DIM_MOVIE = f"WITH {STAR_CTES} SELECT * FROM dim_filme"
FACT_POPULAR = f"WITH {STAR_CTES} SELECT * FROM fact"
FACT_POPULAR_MAX_RUNTIME = f"""WITH {STAR_CTES}
SELECT id_data, id_filme, media_votos, contagem_votos, max(duracao_minutos) AS duracao_minutos
FROM fact GROUP BY ALL"""

# The films view: one row per film of the fact.
FILMS_CTES = f"""{STAR_CTES},
best AS (SELECT id_filme AS id, titulo_filme AS title, popularidade AS popularity,
                row_number() OVER (PARTITION BY id_filme ORDER BY popularidade DESC NULLS LAST,
                                   titulo_filme DESC NULLS LAST) AS rn FROM dim_filme),
genres AS (SELECT id_filme AS id, list_sort(list(DISTINCT genero) FILTER (WHERE genero IS NOT NULL)) AS genres
           FROM dim_filme GROUP BY id_filme),
reading AS (SELECT id_filme AS id, contagem_votos AS votes, media_votos AS rating,
                   row_number() OVER (PARTITION BY id_filme ORDER BY contagem_votos DESC NULLS LAST,
                                      media_votos DESC NULLS LAST) AS rn FROM fact),
runtime AS (SELECT id_filme AS id, max(duracao_minutos) AS runtime FROM fact GROUP BY id_filme),
period AS (SELECT id_data AS id, ano_lancamento AS year, mes_lancamento AS month,
                  row_number() OVER (PARTITION BY id_data ORDER BY ano_lancamento DESC NULLS LAST,
                                     mes_lancamento DESC NULLS LAST) AS rn FROM dim_tempo),
films AS (
  SELECT r.id, b.title, coalesce(g.genres, CAST([] AS VARCHAR[])) AS genres, b.popularity, r.votes, r.rating,
         rt.runtime, p.year, p.month
  FROM (SELECT * FROM reading WHERE rn = 1) r
  JOIN runtime rt ON rt.id = r.id
  LEFT JOIN (SELECT * FROM best WHERE rn = 1) b ON b.id = r.id
  LEFT JOIN genres g ON g.id = r.id
  LEFT JOIN (SELECT * FROM period WHERE rn = 1) p ON p.id = r.id)
"""

FILMS_VIEW = f"WITH {FILMS_CTES} SELECT * FROM films"

# Row counts of the eight lake tables after a refresh.
LAKE_REFRESH = f"""WITH {STAR_CTES},
tm AS ({TRUSTED_MOVIES}), ts AS ({TRUSTED_SERIES}), tn AS ({TRUSTED_NOW_PLAYING}), tg AS ({TRUSTED_GENRES})
SELECT 'movies' AS table_name, (SELECT count(*) FROM tm) AS rows
UNION ALL SELECT 'series', (SELECT count(*) FROM ts)
UNION ALL SELECT 'movies_populares', (SELECT count(*) FROM tp)
UNION ALL SELECT 'movies_cartaz', (SELECT count(*) FROM tn)
UNION ALL SELECT 'movies_generos', (SELECT count(*) FROM tg)
UNION ALL SELECT 'dim_tempo', (SELECT count(*) FROM dim_tempo)
UNION ALL SELECT 'dim_filme', (SELECT count(*) FROM dim_filme)
UNION ALL SELECT 'fato_filme_popular', (SELECT count(*) FROM fact)"""


def _registered(database: str, table: str, sql: str, dated: bool) -> str:
    partition = "column_name IN ('ano_raw', 'mes_raw', 'dia_raw')" if dated else "false"
    return (
        f"SELECT '{database}' AS database, '{table}' AS table_name, column_name, "
        "CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
        "WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date' ELSE lower(column_type) END AS data_type, "
        f"{partition} AS is_partition FROM (DESCRIBE {sql})"
    )


# Every column of the eight registered lake tables with its type, described from the tables' own SQL.
CATALOG_REGISTER = "\nUNION ALL\n".join([
    _registered("trusted", "movies", TRUSTED_MOVIES, False),
    _registered("trusted", "series", TRUSTED_SERIES, False),
    _registered("trusted", "movies_populares", TRUSTED_POPULAR, True),
    _registered("trusted", "movies_cartaz", TRUSTED_NOW_PLAYING, True),
    _registered("trusted", "movies_generos", TRUSTED_GENRES, True),
    _registered("refined", "dim_tempo", DIM_TIME, False),
    _registered("refined", "dim_filme", DIM_MOVIE, False),
    _registered("refined", "fato_filme_popular", FACT_POPULAR, False),
])
