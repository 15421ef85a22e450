"""DuckDB SQL stating what the credit analytics return, over the landed ``movie_credits`` and ``series_credits``."""

from __future__ import annotations

from lakekit.plans.trusted_sql import SPLIT, double_rule, int_rule, path_day

_BIRTH = int_rule("anoNascimento")
_GENRES = (f"(SELECT DISTINCT id, g AS genre FROM movie_credits, "
           f"unnest(string_split_regex(genero, {SPLIT})) AS u(g) WHERE g <> '\\N' AND g <> '')")
_CHAR = "CASE WHEN personagem IS NOT NULL AND personagem <> '\\N' THEN personagem END"

ARTIST_FILMOGRAPHY = f"""
SELECT nomeArtista, {_BIRTH} AS birth_year, count(DISTINCT id) AS titles, count(*) AS credits,
       min({int_rule('anoLancamento')}) AS first_year, max({int_rule('anoLancamento')}) AS last_year,
       count(DISTINCT {_CHAR}) AS characters
FROM movie_credits GROUP BY 1, 2"""

TOP_CAST_BY_VOTES = f"""
WITH tv AS (SELECT id, coalesce(max({int_rule('numeroVotos')}), 0) AS v FROM movie_credits GROUP BY id),
pairs AS (SELECT DISTINCT nomeArtista, {_BIRTH} AS birth_year, id FROM movie_credits),
a AS (SELECT nomeArtista, birth_year, count(*) AS titles, CAST(sum(v) AS BIGINT) AS votes
      FROM pairs JOIN tv USING (id) GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY votes DESC, nomeArtista ASC, birth_year ASC NULLS LAST) AS INTEGER) AS rank,
       nomeArtista, birth_year, titles, votes
FROM a ORDER BY votes DESC, nomeArtista ASC, birth_year ASC NULLS LAST LIMIT 20"""

CAST_SIZE_PER_TITLE = f"""
WITH a AS (SELECT id, count(*) AS artists FROM (SELECT DISTINCT id, nomeArtista, {_BIRTH} FROM movie_credits) GROUP BY id)
SELECT m.id, max(tituloPincipal) AS title, count(*) AS credits, any_value(a.artists) AS artists,
       count(DISTINCT {_CHAR}) AS characters
FROM movie_credits m JOIN a ON a.id = m.id GROUP BY m.id"""

GENRE_RUNTIME_STATS = f"""
WITH rt AS (SELECT id, max({int_rule('tempoMinutos')}) AS r FROM movie_credits GROUP BY id)
SELECT genre, count(*) AS titles, avg(r) AS mean_runtime, min(r) AS min_runtime, max(r) AS max_runtime
FROM {_GENRES} g JOIN rt USING (id) WHERE r IS NOT NULL GROUP BY genre"""

GENRE_PAIR_COOCCURRENCE = f"""
WITH g AS {_GENRES}
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles
FROM g a JOIN g b ON a.id = b.id AND a.genre < b.genre GROUP BY 1, 2"""

PROFESSION_COUNTS = f"""
WITH r AS (SELECT row_number() OVER () AS rid, nomeArtista, {_BIRTH} AS b, profissao FROM movie_credits),
i AS (SELECT DISTINCT rid, nomeArtista, b, p FROM r, unnest(string_split_regex(profissao, {SPLIT})) AS u(p) WHERE p <> '')
SELECT p AS profession, count(DISTINCT (nomeArtista, b)) AS artists, count(*) AS credits FROM i GROUP BY p"""

KNOWN_FOR_RESOLUTION = f"""
WITH i AS (SELECT DISTINCT k, nomeArtista, {_BIRTH} AS b FROM movie_credits,
           unnest(string_split_regex(titulosMaisConhecidos, {SPLIT})) AS u(k) WHERE k <> ''),
ids AS (SELECT id FROM movie_credits UNION SELECT id FROM series_credits)
SELECT k AS title_id, count(*) AS referencing_artists, bool_or(ids.id IS NOT NULL) AS known
FROM i LEFT JOIN ids ON ids.id = i.k GROUP BY k"""

SERIES_RUN_LENGTH = f"""
SELECT id, max(tituloPincipal) AS title, min({int_rule('anoLancamento')}) AS start_year,
       max({int_rule('anoTermino')}) AS end_year, max({int_rule('anoTermino')}) IS NULL AS running,
       max({int_rule('anoTermino')}) - min({int_rule('anoLancamento')}) AS years
FROM series_credits GROUP BY id"""

CAST_AGE_AT_RELEASE = f"""
WITH rel AS (SELECT id, max({int_rule('anoLancamento')}) AS y FROM movie_credits GROUP BY id),
c AS (SELECT DISTINCT id, nomeArtista, {_BIRTH} AS b FROM movie_credits)
SELECT id, any_value(y) AS release_year, count(*) AS cast_with_age, avg(y - b) AS mean_age,
       min(y - b) AS youngest, max(y - b) AS oldest
FROM c JOIN rel USING (id) WHERE y IS NOT NULL AND b IS NOT NULL GROUP BY id"""

DECADE_GENRE_TREND = f"""
WITH yr AS (SELECT id, max({int_rule('anoLancamento')}) AS y FROM movie_credits GROUP BY id)
SELECT CAST(floor(y / 10) * 10 AS INTEGER) AS decade, genre, count(*) AS titles
FROM {_GENRES} g JOIN yr USING (id) WHERE y IS NOT NULL GROUP BY 1, 2"""

NAMESAKE_TITLES = f"""
SELECT tituloPincipal AS title, count(DISTINCT id) AS title_ids, count(*) AS credits,
       count(DISTINCT {int_rule('tempoMinutos')}) AS runtimes
FROM movie_credits GROUP BY 1 HAVING count(DISTINCT id) >= 2"""

_CSV = ("id, tituloPincipal, tituloOriginal, anoLancamento, tempoMinutos, genero, notaMedia, numeroVotos, "
        "generoArtista, personagem, nomeArtista, anoNascimento, anoFalecimento, profissao, titulosMaisConhecidos")

CREDIT_DEDUP = f"""
SELECT {_CSV}, count(*) AS copies, count(DISTINCT source_file) AS files FROM movie_credits GROUP BY ALL"""

_CSV_MOVIES_SEGMENT = "'CSV/Movies/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/'"

CREDIT_RELANDING_REPORT = f"""
SELECT id, count(DISTINCT source_file) AS files, min({path_day('source_file', _CSV_MOVIES_SEGMENT)}) AS first_date,
       max({path_day('source_file', _CSV_MOVIES_SEGMENT)}) AS last_date, count(*) AS rows
FROM movie_credits GROUP BY id HAVING count(DISTINCT source_file) >= 2"""

_NUMERIC = ["anoLancamento", "anoTermino", "tempoMinutos", "notaMedia", "numeroVotos", "anoNascimento",
            "anoFalecimento"]


def _quality(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        q = f'"{c}"'
        if c in _NUMERIC:
            typed = double_rule(q) if c == "notaMedia" else int_rule(q)
            bad = f"count(*) FILTER (WHERE {q} IS NOT NULL AND {q} <> '\\N' AND {typed} IS NULL)"
        else:
            bad = "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {q} IS NULL) AS nulls, count(*) FILTER (WHERE {q} = '\\N') AS null_tokens, "
            f"CAST({bad} AS BIGINT) AS unparsable FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


_MOVIE_COLUMNS = _CSV.split(", ") + ["source_file"]
_SERIES_COLUMNS = (["id", "tituloPincipal", "tituloOriginal", "anoLancamento", "anoTermino"] + _CSV.split(", ")[4:]
                   + ["source_file"])

DATA_QUALITY_REPORT = _quality("movie_credits", _MOVIE_COLUMNS) + "\nUNION ALL\n" + _quality("series_credits", _SERIES_COLUMNS)


def _infer(c: str) -> str:
    q = f'"{c}"'
    return (f"SELECT '{c}' AS column_name, CASE WHEN count({q}) = 0 THEN 'string' "
            f"WHEN bool_and({int_rule(q)} IS NOT NULL) FILTER (WHERE {q} IS NOT NULL) THEN 'int' "
            f"WHEN bool_and(CASE WHEN regexp_full_match(trim({q}), '[+-]?[0-9]+') THEN try_cast(trim({q}) AS BIGINT) END IS NOT NULL) "
            f"FILTER (WHERE {q} IS NOT NULL) THEN 'bigint' "
            f"WHEN bool_and({double_rule(q)} IS NOT NULL) FILTER (WHERE {q} IS NOT NULL) THEN 'double' "
            f"ELSE 'string' END AS inferred_type FROM movie_credits")


CSV_INFER_TYPES = "\nUNION ALL\n".join(_infer(c) for c in _CSV.split(", "))

# Exact distinct counts; the Spark job's sketch must stay within 5% of these.
EXACT_DISTINCT_ARTISTS_BY_GENRE = f"""
SELECT g AS genre, count(DISTINCT nomeArtista) AS artists
FROM movie_credits, unnest(string_split_regex(genero, {SPLIT})) AS u(g) WHERE g <> '\\N' AND g <> '' GROUP BY g"""

# Exact per-genre runtimes of titles, for checking the approximate quantiles.
GENRE_TITLE_RUNTIMES = f"""
WITH rt AS (SELECT id, max({int_rule('tempoMinutos')}) AS r FROM movie_credits GROUP BY id)
SELECT genre, r FROM {_GENRES} g JOIN rt USING (id) WHERE r IS NOT NULL"""

# Exact rows per title, for checking the frequent-title report.
TITLE_ROW_COUNTS = "SELECT tituloPincipal AS title, count(*) AS rows FROM movie_credits GROUP BY 1"

_SERIES_GENRES = (f"(SELECT DISTINCT id, g AS genre FROM series_credits, "
                  f"unnest(string_split_regex(genero, {SPLIT})) AS u(g) WHERE g <> '\\N' AND g <> '')")

SERIES_GENRE_DISTRIBUTION = f"""
WITH t AS (SELECT id, max({int_rule('tempoMinutos')}) AS r, max({double_rule('notaMedia')}) AS v
           FROM series_credits GROUP BY id)
SELECT genre, count(*) AS titles, avg(r) AS mean_runtime, avg(v) AS mean_rating
FROM {_SERIES_GENRES} g JOIN t USING (id) GROUP BY genre"""

# Fewest co-credit links from the cast of the busiest title (most rows, ties by smallest id) to every
# reachable artist: a breadth-first search whose keyed recursive table holds each artist once.
ARTIST_HOPS_FROM_TITLE = f"""
WITH RECURSIVE
e AS (SELECT DISTINCT nomeArtista AS n, {_BIRTH} AS b, id FROM movie_credits),
src AS (SELECT id FROM movie_credits GROUP BY id ORDER BY count(*) DESC, id LIMIT 1),
reach(n, b, hops) USING KEY (n, b) AS (
  SELECT DISTINCT e.n, e.b, 0 FROM e JOIN src USING (id)
  UNION
  SELECT DISTINCT e2.n, e2.b, r.hops + 1
  FROM reach r JOIN e e1 ON e1.n = r.n AND e1.b IS NOT DISTINCT FROM r.b
       JOIN e e2 ON e2.id = e1.id
  WHERE NOT EXISTS (SELECT 1 FROM recurring.reach v WHERE v.n = e2.n AND v.b IS NOT DISTINCT FROM e2.b)
)
SELECT n AS nomeArtista, b AS birth_year, CAST(hops AS INTEGER) AS hops FROM reach"""

_LOW = "-9223372036854775808"

# Connected components of the co-credit graph: each artist's least artist (name, then birth year with NULL
# first) reached through shared titles, by keyed recursive min-label propagation, with component sizes.
COSTAR_COMPONENTS = f"""
WITH RECURSIVE
e AS (SELECT DISTINCT nomeArtista AS n, coalesce(CAST({_BIRTH} AS BIGINT), {_LOW}) AS b, id FROM movie_credits),
lab(n, b, l) USING KEY (n, b) AS (
  SELECT DISTINCT n, b, {{'n': n, 'b': b}} FROM e
  UNION
  SELECT e2.n, e2.b, min(r.l)
  FROM lab r JOIN e e1 ON e1.n = r.n AND e1.b = r.b
       JOIN e e2 ON e2.id = e1.id
       JOIN recurring.lab cur ON cur.n = e2.n AND cur.b = e2.b
  WHERE r.l < cur.l
  GROUP BY e2.n, e2.b
),
sizes AS (SELECT l, count(*) AS s FROM lab GROUP BY l)
SELECT n AS nomeArtista, CAST(CASE WHEN b = {_LOW} THEN NULL ELSE b END AS INTEGER) AS birth_year,
       l.n AS component_name, CAST(CASE WHEN l.b = {_LOW} THEN NULL ELSE l.b END AS INTEGER) AS component_birth,
       s AS component_size
FROM lab JOIN sizes USING (l)"""
