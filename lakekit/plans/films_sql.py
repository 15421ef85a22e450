"""DuckDB SQL stating what the dashboard questions over the films view return.

Every constant is a complete query over the landed tables; the films view comes from
:data:`lakekit.plans.trusted_sql.FILMS_CTES`.
"""

from __future__ import annotations

from lakekit.plans.trusted_sql import FILMS_CTES

_FOCUS = "list_has_any(genres, ['Drama', 'Romance'])"
_POP = ("pop AS (SELECT *, " + _FOCUS + " AS focus FROM films "
        "ORDER BY popularity DESC NULLS LAST, id ASC LIMIT 100)")

FOCUS_GENRE_SHARE = f"""WITH {FILMS_CTES}, {_POP},
tot AS (SELECT count(*) AS n, coalesce(sum(votes), 0) AS v FROM pop),
grp AS (SELECT 'focus' AS group_name, true AS f UNION ALL SELECT 'other', false)
SELECT grp.group_name, CAST(count(pop.id) AS BIGINT) AS films,
       CASE WHEN tot.n > 0 THEN count(pop.id) / tot.n END AS film_share,
       CAST(coalesce(sum(pop.votes), 0) AS BIGINT) AS votes,
       CASE WHEN tot.v <> 0 THEN coalesce(sum(pop.votes), 0) / tot.v END AS vote_share,
       avg(pop.rating) AS mean_rating
FROM grp CROSS JOIN tot LEFT JOIN pop ON pop.focus = grp.f
GROUP BY grp.group_name, tot.n, tot.v"""

FOCUS_GENRE_RUNTIME = f"""WITH {FILMS_CTES}, {_POP}
SELECT count(*) FILTER (WHERE focus) AS focus_films, count(*) FILTER (WHERE NOT focus) AS other_films,
       avg(runtime) FILTER (WHERE focus) AS focus_runtime, avg(runtime) FILTER (WHERE NOT focus) AS other_runtime,
       avg(runtime) FILTER (WHERE focus) - avg(runtime) FILTER (WHERE NOT focus) AS runtime_diff
FROM pop"""

AVERAGE_RATING = f"""WITH {FILMS_CTES}
SELECT count(*) AS films, avg(rating) AS mean_rating,
       CASE WHEN sum(votes) FILTER (WHERE rating IS NOT NULL) <> 0
            THEN sum(rating * votes) / sum(votes) FILTER (WHERE rating IS NOT NULL) END AS weighted_rating,
       avg(rating) FILTER (WHERE votes > 0) AS voted_mean_rating
FROM films"""

VOTES_PER_MOVIE = f"WITH {FILMS_CTES} SELECT id, title, votes FROM films"

GENRE_DISTRIBUTION = f"""WITH {FILMS_CTES},
n AS (SELECT count(*) AS n FROM films),
fg AS (SELECT g AS genre, votes, rating FROM films, unnest(genres) AS u(g)
       UNION ALL SELECT NULL, votes, rating FROM films WHERE len(genres) = 0)
SELECT genre, count(*) AS films, count(*) / any_value(n.n) AS film_share, CAST(sum(votes) AS BIGINT) AS votes,
       avg(rating) AS mean_rating
FROM fg CROSS JOIN n GROUP BY genre"""

TOP_POPULAR = f"""WITH {FILMS_CTES}
SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, title, popularity, votes, rating
FROM films ORDER BY popularity DESC NULLS LAST, id LIMIT 10"""

METRICS_BY_PERIOD = f"""WITH {FILMS_CTES}
SELECT year, month, count(*) AS films, CAST(sum(votes) AS BIGINT) AS votes, avg(popularity) AS mean_popularity
FROM films GROUP BY year, month"""

METRICS_BY_LANGUAGE = f"""WITH {FILMS_CTES},
lang AS (SELECT id, max(original_language) AS language FROM tp GROUP BY id)
SELECT lang.language, count(*) AS films, CAST(sum(votes) AS BIGINT) AS votes, avg(popularity) AS mean_popularity
FROM films LEFT JOIN lang ON lang.id = films.id GROUP BY lang.language"""

METRICS_BY_POPULARITY_BAND = f"""WITH {FILMS_CTES}
SELECT CAST(floor(popularity / 10.0) * 10.0 AS DOUBLE) AS band_start, count(*) AS films,
       CAST(sum(votes) AS BIGINT) AS votes, avg(popularity) AS mean_popularity
FROM films GROUP BY 1"""

DASHBOARD_SUMMARY = f"""WITH {FILMS_CTES},
top AS (SELECT id FROM films ORDER BY popularity DESC NULLS LAST, id LIMIT 1),
g AS (SELECT count(DISTINCT x) AS genres FROM films, unnest(genres) AS u(x))
SELECT count(*) AS films, avg(rating) AS mean_rating, CAST(sum(votes) AS BIGINT) AS total_votes,
       CASE WHEN count(*) > 0 THEN CAST(sum(votes) AS DOUBLE) / count(*) END AS votes_per_film,
       (SELECT genres FROM g) AS genres, (SELECT id FROM top) AS top_film_id
FROM films"""

RATING_REGRESSION_INPUT = f"""WITH {FILMS_CTES}
SELECT rating AS y, ln(1 + votes) AS x1, CAST(runtime AS DOUBLE) AS x2 FROM films
WHERE votes > 0 AND rating IS NOT NULL AND runtime IS NOT NULL"""

CATALOG_SQL_VIEWS = FOCUS_GENRE_SHARE

# Least squares of rating on ln(1 + votes) and runtime, solved from centred second moments.
RATING_REGRESSION = f"""WITH {FILMS_CTES},
x AS (SELECT rating AS y, ln(1 + votes) AS x1, CAST(runtime AS DOUBLE) AS x2 FROM films
      WHERE votes > 0 AND rating IS NOT NULL AND runtime IS NOT NULL),
m AS (SELECT count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2, var_pop(x1) AS v11, var_pop(x2) AS v22,
             covar_pop(x1, x2) AS v12, covar_pop(x1, y) AS c1, covar_pop(x2, y) AS c2, var_pop(y) AS vy FROM x),
b AS (SELECT *, v11 * v22 - v12 * v12 AS det FROM m),
s AS (SELECT *, n >= 3 AND v11 > 0 AND v22 > 0 AND det > 1e-12 * v11 * v22 AS ok FROM b),
f AS (SELECT n, my, m1, m2, vy, c1, c2,
             CASE WHEN ok THEN (c1 * v22 - c2 * v12) / det END AS b1,
             CASE WHEN ok THEN (c2 * v11 - c1 * v12) / det END AS b2 FROM s)
SELECT n, my - b1 * m1 - b2 * m2 AS intercept, b1 AS coef_log_votes, b2 AS coef_runtime,
       CASE WHEN b1 IS NOT NULL THEN CASE WHEN vy > 0 THEN (b1 * c1 + b2 * c2) / vy ELSE 1.0 END END AS r2
FROM f"""
