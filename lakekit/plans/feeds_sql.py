"""DuckDB SQL stating what the feed analytics return, over the landed page tables and genre documents."""

from __future__ import annotations

from lakekit.plans.trusted_sql import (
    TRUSTED_MOVIES, TRUSTED_NOW_PLAYING, TRUSTED_POPULAR, TRUSTED_SERIES, date_rule, double_rule, path_day, path_part,
)


def _elements(table: str) -> str:
    return (f"(SELECT source_file, page, fetched_at, {path_day('source_file')} AS d, unnest(results) AS r "
            f"FROM {table})")


def _dated(table: str) -> str:
    return f"(SELECT * FROM {_elements(table)} WHERE d IS NOT NULL AND r.id IS NOT NULL)"


FILM_DAILY_READINGS = f"""
SELECT r.id AS id, d AS ingest_date, count(*) AS appearances, max(r.popularity) AS popularity,
       max(r.vote_count) AS vote_count, max(r.vote_average) AS vote_average
FROM {_dated('popular_pages')} GROUP BY 1, 2"""

POPULARITY_MOVERS = f"""
WITH daily AS ({FILM_DAILY_READINGS}),
w AS (SELECT id, ingest_date, popularity,
             lag(ingest_date) OVER (PARTITION BY id ORDER BY ingest_date) AS prev_date,
             lag(popularity) OVER (PARTITION BY id ORDER BY ingest_date) AS prev_popularity FROM daily)
SELECT id, ingest_date, prev_date, popularity, prev_popularity, popularity - prev_popularity AS change,
       CASE WHEN prev_popularity <> 0 THEN popularity / prev_popularity END AS ratio
FROM w WHERE prev_date IS NOT NULL"""

NEW_FILMS_PER_DAY = f"""
WITH s AS (SELECT DISTINCT r.id AS id, d FROM {_dated('popular_pages')}),
f AS (SELECT id, min(d) AS first FROM s GROUP BY id)
SELECT d AS ingest_date, count(*) AS films, count(*) FILTER (WHERE d = first) AS new_films,
       count(*) FILTER (WHERE d <> first) AS returning_films
FROM s JOIN f USING (id) GROUP BY d"""

FEED_OVERLAP = f"""
WITH p AS (SELECT DISTINCT d, r.id AS id FROM {_dated('popular_pages')}),
n AS (SELECT DISTINCT d, r.id AS id FROM {_dated('now_playing_pages')}),
days AS (SELECT d FROM p UNION SELECT d FROM n)
SELECT days.d AS ingest_date,
       (SELECT count(*) FROM p WHERE p.d = days.d) AS popular_films,
       (SELECT count(*) FROM n WHERE n.d = days.d) AS now_playing_films,
       (SELECT count(*) FROM p JOIN n ON p.d = n.d AND p.id = n.id WHERE p.d = days.d) AS both_films
FROM days"""

NOW_PLAYING_WINDOW_CHECK = f"""
WITH f AS (SELECT source_file, {date_rule('dates.minimum')} AS lo, {date_rule('dates.maximum')} AS hi, results
           FROM now_playing_pages),
e AS (SELECT source_file, lo, hi, {date_rule('r.release_date')} AS rd FROM f, unnest(f.results) AS u(r))
SELECT f.source_file, count(e.source_file) AS entries,
       count(*) FILTER (WHERE rd IS NOT NULL AND e.lo IS NOT NULL AND e.hi IS NOT NULL AND rd BETWEEN e.lo AND e.hi) AS in_window,
       count(*) FILTER (WHERE rd IS NOT NULL AND e.lo IS NOT NULL AND e.hi IS NOT NULL AND NOT (rd BETWEEN e.lo AND e.hi)) AS outside,
       count(*) FILTER (WHERE e.source_file IS NOT NULL AND (rd IS NULL OR e.lo IS NULL OR e.hi IS NULL)) AS unknown
FROM f LEFT JOIN e ON e.source_file = f.source_file GROUP BY f.source_file"""

PAGE_REPEATS = f"""
SELECT d AS ingest_date, r.id AS id, count(*) AS appearances, count(DISTINCT page) AS pages,
       count(DISTINCT (r.popularity, r.vote_count, r.vote_average)) AS readings
FROM {_dated('popular_pages')} GROUP BY 1, 2 HAVING count(*) >= 2"""


def _completeness(table: str, feed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, d AS ingest_date, count(*) AS files, count(DISTINCT page) AS pages, max(page) AS max_page,
       max(total_pages) AS reported_total_pages,
       CAST(max(page) - count(DISTINCT page) FILTER (WHERE page >= 1) AS BIGINT) AS missing_below_max,
       count(*) FILTER (WHERE results IS NULL OR len(results) = 0) AS empty_files
FROM (SELECT *, {path_day('source_file')} AS d FROM {table}) WHERE d IS NOT NULL GROUP BY d"""


PAGE_COMPLETENESS = _completeness("popular_pages", "popular") + "\nUNION ALL\n" + _completeness("now_playing_pages", "now_playing")

LANGUAGE_SHARE_BY_DAY = f"""
WITH e AS (SELECT d, r.id AS id, r.original_language AS language FROM {_dated('popular_pages')}),
day AS (SELECT d, count(DISTINCT id) AS n FROM e GROUP BY d)
SELECT e.d AS ingest_date, language, count(DISTINCT id) AS films, count(DISTINCT id) / any_value(day.n) AS share
FROM e JOIN day USING (d) GROUP BY 1, 2"""

FILM_CURRENT_UPSERT = """
WITH e AS (SELECT source_file, fetched_at, unnest(results) AS r FROM popular_pages),
k AS (SELECT r.id AS id, r.title AS title, r.popularity AS popularity, r.vote_count AS vote_count,
             r.vote_average AS vote_average, r.release_date AS release_date, fetched_at, source_file,
             row_number() OVER (PARTITION BY r.id ORDER BY fetched_at DESC, source_file DESC,
                                r.popularity DESC NULLS LAST, r.vote_count DESC NULLS LAST,
                                r.vote_average DESC NULLS LAST, r.title DESC NULLS LAST,
                                r.release_date DESC NULLS LAST) AS rn
      FROM e WHERE r.id IS NOT NULL)
SELECT id, title, popularity, vote_count, vote_average, release_date, timezone('UTC', fetched_at) AS fetched_at,
       source_file
FROM k WHERE rn = 1"""

FILM_VOTE_HISTORY = """
WITH e AS (SELECT DISTINCT r.id AS id, timezone('UTC', fetched_at) AS t, r.vote_count AS c, r.vote_average AS a
           FROM (SELECT fetched_at, unnest(results) AS r FROM popular_pages) WHERE r.id IS NOT NULL),
o AS (SELECT *, lag(c) OVER w AS pc, lag(a) OVER w AS pa, row_number() OVER w AS rn FROM e
      WINDOW w AS (PARTITION BY id ORDER BY t, c NULLS FIRST, a NULLS FIRST)),
s AS (SELECT id, t, c, a FROM o WHERE rn = 1 OR pc IS DISTINCT FROM c OR pa IS DISTINCT FROM a)
SELECT id, c AS vote_count, a AS vote_average, t AS valid_from,
       lead(t) OVER w AS valid_to, lead(t) OVER w IS NULL AS is_current
FROM s WINDOW w AS (PARTITION BY id ORDER BY t, c NULLS FIRST, a NULLS FIRST)"""

_LOOKUP = "(SELECT DISTINCT g.id AS genre_id, g.name AS genre_name FROM (SELECT unnest(genres) AS g FROM genre_lists))"

FOCUS_SHARE_BY_DAY = f"""
WITH tp AS ({TRUSTED_POPULAR}),
dated AS (SELECT *, {path_day('source_file')} AS d FROM tp),
pf AS (SELECT d, id, max(popularity) AS p, list(DISTINCT l.genre_name) FILTER (WHERE l.genre_name IS NOT NULL) AS gs
       FROM dated LEFT JOIN {_LOOKUP} l USING (genre_id) WHERE d IS NOT NULL GROUP BY d, id),
r AS (SELECT *, row_number() OVER (PARTITION BY d ORDER BY p DESC NULLS LAST, id) AS rn FROM pf)
SELECT d AS ingest_date, count(*) FILTER (WHERE list_has_any(gs, ['Drama', 'Romance'])) AS focus_films,
       count(*) FILTER (WHERE NOT list_has_any(gs, ['Drama', 'Romance'])) AS other_films,
       count(*) FILTER (WHERE list_has_any(gs, ['Drama', 'Romance'])) / count(*) AS focus_share
FROM r WHERE rn <= 100 GROUP BY d"""


def _late(table: str, feed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, pd AS path_date, count(*) AS files,
       count(*) FILTER (WHERE CAST(timezone('UTC', fetched_at) AS DATE) > pd) AS late_files,
       max(epoch_us(fetched_at) - epoch_us(CAST(pd AS TIMESTAMP))) / 3600000000.0 AS max_delay_hours
FROM (SELECT *, {path_day('source_file')} AS pd FROM {table}) WHERE pd IS NOT NULL GROUP BY pd"""


LATE_FILES_REPORT = _late("popular_pages", "popular") + "\nUNION ALL\n" + _late("now_playing_pages", "now_playing")


def _batch(table: str) -> str:
    y, m, d = (path_part("source_file", i) for i in (1, 2, 3))
    return f"""
SELECT '{table}' AS table_name, * FROM (SELECT NULL::INTEGER, NULL::INTEGER, NULL::INTEGER) AS z(ano_raw, mes_raw, dia_raw)
WHERE NOT EXISTS (SELECT 1 FROM {table} WHERE {y} IS NOT NULL)
UNION ALL
SELECT '{table}', y, m, d FROM (SELECT {y} AS y, {m} AS m, {d} AS d FROM {table} WHERE {y} IS NOT NULL
                               ORDER BY y, m, d LIMIT 1)"""


BATCH_DATE = "\nUNION ALL\n".join(_batch(t) for t in ("popular_pages", "now_playing_pages", "genre_lists"))


def _unknown(table: str, feed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, gid AS genre_id, count(*) AS entries, count(DISTINCT fid) AS films
FROM (SELECT DISTINCT source_file, pos, fid, gid FROM (
        SELECT source_file, generate_subscripts(results, 1) AS pos, unnest(results) AS r FROM {table}) x,
        LATERAL (SELECT x.r.id AS fid) f, unnest(x.r.genre_ids) AS u(gid)
      WHERE gid IS NOT NULL AND gid NOT IN (SELECT genre_id FROM {_LOOKUP} WHERE genre_id IS NOT NULL))
GROUP BY gid"""


UNKNOWN_GENRE_IDS = _unknown("popular_pages", "popular") + "\nUNION ALL\n" + _unknown("now_playing_pages", "now_playing")

GENRE_LOOKUP_CHANGES = """
WITH docs AS (SELECT source_file, fetched_at,
                     lag(source_file) OVER (ORDER BY fetched_at, source_file) AS prev FROM genre_lists),
e AS (SELECT source_file, g.id AS genre_id, max(g.name) AS name
      FROM (SELECT source_file, unnest(genres) AS g FROM genre_lists) WHERE g.id IS NOT NULL GROUP BY 1, 2),
cur AS (SELECT d.source_file, d.fetched_at, e.genre_id, e.name FROM docs d JOIN e ON e.source_file = d.source_file
        WHERE d.prev IS NOT NULL),
old AS (SELECT d.source_file, d.fetched_at, e.genre_id, e.name FROM docs d JOIN e ON e.source_file = d.prev),
ch AS (SELECT coalesce(c.source_file, o.source_file) AS source_file, coalesce(c.fetched_at, o.fetched_at) AS fetched_at,
              coalesce(c.genre_id, o.genre_id) AS genre_id, o.name AS old_name, c.name AS new_name,
              o.genre_id IS NULL AS added, c.genre_id IS NULL AS removed
       FROM cur c FULL JOIN old o ON c.source_file = o.source_file AND c.genre_id = o.genre_id)
SELECT source_file, timezone('UTC', fetched_at) AS fetched_at, genre_id,
       CASE WHEN added THEN 'added' WHEN removed THEN 'removed' ELSE 'renamed' END AS change, old_name, new_name
FROM ch WHERE added OR removed OR old_name IS DISTINCT FROM new_name"""

_MOVIE_ROWS = "genero IS NOT NULL AND generoArtista IS NOT NULL AND profissao IS NOT NULL AND titulosMaisConhecidos IS NOT NULL"

TITLE_MATCH_REPORT = f"""
WITH tp AS ({TRUSTED_POPULAR}),
ft AS (SELECT DISTINCT id, title FROM tp WHERE title IS NOT NULL),
ct AS (SELECT DISTINCT tituloPincipal AS t, id AS cid FROM movie_credits WHERE {_MOVIE_ROWS}),
ex AS (SELECT ft.id, count(DISTINCT cid) AS n FROM ft JOIN ct ON ct.t = ft.title GROUP BY ft.id),
lo AS (SELECT DISTINCT ft.id FROM ft JOIN (SELECT DISTINCT lower(regexp_replace(t, '^\\s+|\\s+$', '', 'g')) AS k FROM ct) c
       ON c.k = lower(regexp_replace(ft.title, '^\\s+|\\s+$', '', 'g')))
SELECT f.id, f.title, ex.id IS NOT NULL AS exact_match, lo.id IS NOT NULL AS loose_match,
       CAST(coalesce(ex.n, 0) AS BIGINT) AS namesake_ids
FROM (SELECT id, max(title) AS title FROM tp GROUP BY id) f LEFT JOIN ex USING (id) LEFT JOIN lo USING (id)"""

RATING_CONSISTENCY = f"""
WITH tp AS ({TRUSTED_POPULAR}),
ft AS (SELECT DISTINCT id, title FROM tp WHERE title IS NOT NULL),
fr AS (SELECT id, max(vote_average) AS r FROM tp GROUP BY id),
m AS (SELECT tituloPincipal AS t, id AS cid, {double_rule('notaMedia')} AS nm FROM movie_credits WHERE {_MOVIE_ROWS}),
cr AS (SELECT cid, max(nm) AS r FROM m GROUP BY cid),
p AS (SELECT DISTINCT ft.id AS film_id, m.cid AS credit_id FROM ft JOIN m ON m.t = ft.title)
SELECT film_id, credit_id, fr.r AS feed_rating, cr.r AS csv_rating, fr.r - cr.r AS diff
FROM p JOIN fr ON fr.id = p.film_id JOIN cr ON cr.cid = p.credit_id"""

TITLE_JOIN_FANOUT = f"""
WITH tp AS ({TRUSTED_POPULAR}), tm AS ({TRUSTED_MOVIES}),
l AS (SELECT title, count(*) AS n FROM tp WHERE title IS NOT NULL GROUP BY title),
r AS (SELECT tituloPrincipal AS title, count(*) AS n, count(DISTINCT tempoMinutos) AS rt FROM tm GROUP BY 1)
SELECT l.title, l.n AS popular_rows, r.n AS movies_rows, l.n * r.n AS pairs, r.rt AS runtimes
FROM l JOIN r USING (title)"""

PREVIEW_ROWS = f"""
WITH tp AS ({TRUSTED_POPULAR})
SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST, id NULLS LAST, genre_id NULLS LAST,
                               source_file NULLS LAST) AS INTEGER) AS row_number,
       id, title, genre_id, popularity, source_file
FROM tp ORDER BY popularity DESC NULLS LAST, id NULLS LAST, genre_id NULLS LAST, source_file NULLS LAST LIMIT 5"""

UNIFY_SOURCES = f"""
WITH tm AS ({TRUSTED_MOVIES}),
ts AS ({TRUSTED_SERIES}),
tp AS ({TRUSTED_POPULAR}), tn AS ({TRUSTED_NOW_PLAYING}), l AS {_LOOKUP}
SELECT DISTINCT * FROM (
  SELECT 'movies_csv' AS source, id AS source_id, tituloPrincipal AS title, anoLancamento AS year, genero AS genre,
         notaMedia AS rating, numeroVotos AS votes FROM tm
  UNION ALL
  SELECT 'series_csv', id, tituloPrincipal, anoLancamento, genero, notaMedia, numeroVotos FROM ts
  UNION ALL
  SELECT 'popular_api', CAST(id AS VARCHAR), title, CAST(year(release_date) AS INTEGER), l.genre_name, vote_average,
         vote_count FROM tp LEFT JOIN l USING (genre_id)
  UNION ALL
  SELECT 'now_playing_api', CAST(id AS VARCHAR), title, CAST(year(release_date) AS INTEGER), l.genre_name,
         vote_average, vote_count FROM tn LEFT JOIN l USING (genre_id))"""



def _arrivals(table: str, feed: str) -> str:
    return (f"SELECT '{feed}' AS feed, timezone('UTC', fetched_at) AS t, "
            f"coalesce(CAST(timezone('UTC', fetched_at) AS DATE) > {path_day('source_file')}, false) AS late FROM {table}")


# Landed page files per feed and UTC hour of arrival.
PAGES_PER_HOUR = f"""
SELECT feed, date_trunc('hour', t) AS window_start, date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end,
       count(*) AS files, count(*) FILTER (WHERE late) AS late_files
FROM ({_arrivals('popular_pages', 'popular')} UNION ALL {_arrivals('now_playing_pages', 'now_playing')})
GROUP BY 1, 2, 3"""


# Each film's best daily feed position against its previous ingestion day.
FEED_RANK_DRIFT = f"""
WITH s AS (SELECT {path_day('source_file')} AS d, CAST((page - 1) * 20 + pos AS INTEGER) AS position, results[pos].id AS id
           FROM (SELECT source_file, page, results, generate_subscripts(results, 1) AS pos FROM popular_pages)),
daily AS (SELECT id, d, min(position) AS position FROM s WHERE id IS NOT NULL AND d IS NOT NULL GROUP BY id, d),
w AS (SELECT *, lag(d) OVER (PARTITION BY id ORDER BY d) AS prev_date,
             lag(position) OVER (PARTITION BY id ORDER BY d) AS prev_position FROM daily)
SELECT id, d AS ingest_date, position, prev_date, prev_position, CAST(position - prev_position AS INTEGER) AS change FROM w"""

_VERDICT_REASON = r"""CASE WHEN status <> 200 THEN 'status'
            WHEN body IS NULL OR trim(regexp_replace(body, '\s', ' ', 'g')) = '' THEN 'empty'
            WHEN NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) THEN 'malformed'
       END"""

# Quarantined API responses with their reason, repeats kept.
REJECT_CORRUPT_RESPONSES = f"""
SELECT resource, page, timezone('UTC', requested_at) AS requested_at, status, reason
FROM (SELECT *, {_VERDICT_REASON} AS reason FROM api_responses) WHERE reason IS NOT NULL"""


# Pages of a day for which only rejected responses were logged.
PAGES_TO_REFETCH = f"""
WITH r AS (SELECT resource, page, timezone('UTC', requested_at) AS sent, {_VERDICT_REASON} AS reason FROM api_responses)
SELECT resource, page, CAST(sent AS DATE) AS request_date, count(DISTINCT sent) AS attempts, max(sent) AS last_requested_at,
       first(reason ORDER BY sent DESC, reason) AS reason
FROM r GROUP BY 1, 2, 3 HAVING count(*) = count(reason)"""


def _json_int(path: str) -> str:
    return (f"CASE WHEN json_type(body, '{path}') IN ('UBIGINT', 'BIGINT') "
            f"THEN try_cast(json_extract(body, '{path}') AS INTEGER) END")


# Clean response bodies read with the declared page fields, one row per clean response.
JSON_SCAN_RESPONSES = f"""
SELECT resource, timezone('UTC', requested_at) AS requested_at, {_json_int('$.page')} AS page,
       {_json_int('$.total_pages')} AS total_pages, {_json_int('$.total_results')} AS total_results,
       CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN CAST(json_array_length(body, '$.results') AS INTEGER) END
           AS results_count
FROM (SELECT *, {_VERDICT_REASON} AS reason FROM api_responses) WHERE reason IS NULL"""


_CSV_HEADER = ("id|tituloPincipal|tituloOriginal|anoLancamento|tempoMinutos|genero|notaMedia|numeroVotos|"
               "generoArtista|personagem|nomeArtista|anoNascimento|anoFalecimento|profissao|titulosMaisConhecidos")

# Raw CSV lines classified: each field is a run of characters other than | and ", or "quoted" segments; the
# delimiter after each field is replaced by a control character and the line is split there.
_CLASSIFIED_LINES = f"""
WITH l AS (SELECT DISTINCT ON (source_file, line_no) source_file, line_no, line,
                  regexp_replace(line, '\\r$', '') AS text FROM credit_lines),
h AS (SELECT source_file, bool_or(line_no = 1 AND text = '{_CSV_HEADER}') AS ok FROM l GROUP BY source_file),
c AS (SELECT l.*, coalesce(h.ok, false) AS ok,
             (length(text) - length(replace(text, '"', ''))) % 2 = 1 AS odd,
             trim(text) = '' AS blank,
             string_split(regexp_replace(text, '((?:[^|"]|"[^"]*")*)[|]', '\\1' || chr(1), 'g'), chr(1)) AS f
      FROM l LEFT JOIN h USING (source_file))
"""

# Rejected raw CSV lines with the reason.
REJECT_CORRUPT_CREDIT_LINES = _CLASSIFIED_LINES + """
SELECT source_file, line_no,
       CASE WHEN NOT ok THEN 'header' WHEN odd THEN 'quote' ELSE 'fields' END AS reason, line
FROM c
WHERE NOT ok OR (line_no <> 1 AND NOT blank AND (odd OR len(f) <> 15))"""


def _unquote(i: int) -> str:
    x = f"f[{i}]"
    return (f"CASE WHEN {x} = '' THEN NULL WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
            f"THEN replace({x}[2:length({x}) - 1], '\"\"', '\"') ELSE {x} END")


_CSV_NAMES = _CSV_HEADER.split("|")

# Records of raw CSV lines in files with the right header.
CSV_SCAN_CREDIT_LINES = _CLASSIFIED_LINES + "SELECT " + ", ".join(
    f"{_unquote(i + 1)} AS {name}" for i, name in enumerate(_CSV_NAMES)
) + """, source_file, line_no
FROM c WHERE ok AND line_no <> 1 AND NOT blank AND NOT odd AND len(f) = 15"""


# Files landed from the response log: one per dated path, the latest request winning, with its byte length.
LAND_FEED_PAGES = """
WITH ok AS (SELECT DISTINCT resource, page, requested_at, status, body FROM api_responses
            WHERE status = 200 AND length(body) > 0),
t AS (SELECT *, printf('RAW/TMDB/JSON/%d/%d/%d/%s_%d.json', year(timezone('UTC', requested_at)),
                       month(timezone('UTC', requested_at)), day(timezone('UTC', requested_at)), resource, page) AS target
      FROM ok),
w AS (SELECT *, row_number() OVER (PARTITION BY target ORDER BY requested_at DESC, body DESC) AS rn FROM t)
SELECT target, resource, page, timezone('UTC', requested_at) AS requested_at, CAST(strlen(body) AS BIGINT) AS bytes
FROM w WHERE rn = 1"""

# CSV files landed from their raw lines under the 2025/9/30 prefix used by the landing job.
LAND_CREDIT_FILES = """
SELECT source_file AS source,
       'RAW/Local/CSV/Movies/2025/9/30/' || regexp_extract(source_file, '([^/]+)$', 1) AS target,
       CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes, 'ok' AS status, CAST(NULL AS VARCHAR) AS error
FROM (SELECT DISTINCT ON (source_file, line_no) source_file, line_no, line FROM credit_lines)
GROUP BY source_file"""


# Each popular film and the one credited title with its title and release year.
FILM_CREDIT_CROSSWALK = f"""
WITH p AS ({TRUSTED_POPULAR}), m AS ({TRUSTED_MOVIES}),
c AS (SELECT p.id, count(DISTINCT m.id) AS candidates, min(m.id) AS credit_id
      FROM (SELECT DISTINCT id, title, year(release_date) AS y FROM p) p
      JOIN (SELECT DISTINCT id, tituloPrincipal, anoLancamento FROM m) m ON m.tituloPrincipal = p.title AND m.anoLancamento = p.y
      GROUP BY p.id),
r AS (SELECT id, max(tempoMinutos) AS runtime FROM m GROUP BY id)
SELECT f.id, coalesce(c.candidates, 0) AS candidates, CASE WHEN c.candidates = 1 THEN c.credit_id END AS credit_id,
       CASE WHEN c.candidates = 1 THEN r.runtime END AS runtime
FROM (SELECT DISTINCT id FROM p WHERE id IS NOT NULL) f LEFT JOIN c ON c.id = f.id LEFT JOIN r ON r.id = c.credit_id"""
