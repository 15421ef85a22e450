"""Compare a Spark DataFrame with DuckDB SQL over the same landed tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

LANDED_TABLES = [
    "movie_credits", "series_credits", "credit_lines", "popular_pages", "now_playing_pages", "genre_lists",
    "api_responses",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(type(v).__name__)) if isinstance(v, float) else (1, repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sorted(rows):
    return sorted(rows, key=lambda r: (_key(r), tuple(0.0 if not isinstance(v, float) else v for v in r)))


def rows_of_spark(df) -> list:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_rows(a: list, b: list) -> bool:
    """Equal as multisets, floats compared with a relative tolerance."""
    if len(a) != len(b):
        return False
    return all(_close(x, y) for x, y in zip(_sorted(a), _sorted(b)))


def diff(a: list, b: list, limit: int = 5) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only {only_a}\nduckdb-only {only_b}"
