"""DuckDB SQL stating what the collaboration reports return, over the landed ``movie_credits``."""

from __future__ import annotations

from lakekit.plans.trusted_sql import int_rule

_CASTS = (f"(SELECT DISTINCT id, nomeArtista AS name, {int_rule('anoNascimento')} AS birth FROM movie_credits "
          "WHERE id IS NOT NULL AND nomeArtista IS NOT NULL)")
_ORDER = "titles DESC, artist_a, birth_a NULLS LAST, artist_b, birth_b NULLS LAST"

ARTIST_COLLABORATIONS_TOP = f"""
WITH c AS {_CASTS},
p AS (SELECT a.name AS artist_a, a.birth AS birth_a, b.name AS artist_b, b.birth AS birth_b, count(*) AS titles
      FROM c a JOIN c b ON a.id = b.id
        AND (a.name < b.name OR (a.name = b.name AND coalesce(a.birth, 9999999999) < coalesce(b.birth, 9999999999)))
      GROUP BY ALL HAVING count(*) >= 2)
SELECT CAST(row_number() OVER (ORDER BY {_ORDER}) AS INTEGER) AS rank, * FROM p ORDER BY {_ORDER} LIMIT 20"""

CAST_OVERLAP_BETWEEN_TITLES = f"""
WITH c AS {_CASTS},
t AS (SELECT DISTINCT tituloPincipal AS title, id FROM movie_credits WHERE id IS NOT NULL AND tituloPincipal IS NOT NULL),
n AS (SELECT id, count(*) AS artists FROM c GROUP BY id)
SELECT ta.title, ta.id AS id_a, tb.id AS id_b, any_value(na.artists) AS artists_a, any_value(nb.artists) AS artists_b,
       count(*) AS shared_artists
FROM t ta JOIN t tb ON ta.title = tb.title AND ta.id < tb.id
JOIN c ca ON ca.id = ta.id JOIN c cb ON cb.id = tb.id AND ca.name = cb.name AND ca.birth IS NOT DISTINCT FROM cb.birth
JOIN n na ON na.id = ta.id JOIN n nb ON nb.id = tb.id
GROUP BY 1, 2, 3"""
