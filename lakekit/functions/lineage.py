"""Lineage columns taken from landed file paths.

Files land under dated prefixes with unpadded month and day, for example ``RAW/TMDB/JSON/2025/9/3/`` for API
pages and ``RAW/Local/CSV/Movies/2025/9/3/`` for CSV exports. The ingestion date of a row is the date of its own
file, so a batch that mixes days is filed correctly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dated path segments of the RAW zone: year, then unpadded month and day.
FEED_DATE_SEGMENT = r"RAW/TMDB/JSON/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/"
MOVIE_CSV_DATE_SEGMENT = r"CSV/Movies/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/"
SERIES_CSV_DATE_SEGMENT = r"CSV/Series/([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})/"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_date_parts(path: str | Column, segment: str = FEED_DATE_SEGMENT) -> tuple[Column, Column, Column]:
    """Integer year, month and day of the dated segment in ``path``; all NULL when the path has none."""
    p = _col(path)
    found = p.rlike(segment)
    return tuple(F.when(found, F.regexp_extract(p, segment, i).cast("int")) for i in (1, 2, 3))


def with_raw_date(df, path_col: str = "source_file", segment: str = FEED_DATE_SEGMENT):
    """Add the ``ano_raw``, ``mes_raw`` and ``dia_raw`` ingestion-date columns from each row's file path."""
    y, m, d = path_date_parts(path_col, segment)
    return df.withColumns({"ano_raw": y, "mes_raw": m, "dia_raw": d})


def path_date(path: str | Column, segment: str = FEED_DATE_SEGMENT) -> Column:
    """The ingestion date of a file path as a DATE, NULL when undated or impossible."""
    y, m, d = path_date_parts(path, segment)
    text = F.concat_ws("-", y.cast("string"), F.lpad(m.cast("string"), 2, "0"), F.lpad(d.cast("string"), 2, "0"))
    return text.try_cast("date")
