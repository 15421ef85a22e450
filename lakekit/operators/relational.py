"""Small relational operators the lake's builders are composed of.

Each is a single DataFrame transformation that Catalyst plans like any other: renames and projections
collapse into one ``Project``, not-null filters are pushed to the scan, ``distinct`` and ``group_max`` run
with partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns (``{"tituloPincipal": "tituloPrincipal"}``); names not present are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def project_alias(df: DataFrame, pairs: list[tuple[str | Column, str]]) -> DataFrame:
    """Select and alias; one input column may feed several outputs (``id`` to ``id_data`` and ``id_filme``)."""
    return df.select(*[(F.col(c) if isinstance(c, str) else c).alias(a) for c, a in pairs])


def drop_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop columns; an unknown name is a no-op."""
    return df.drop(*columns)


def filter_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows where every named column is non-NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates; NULLs compare equal."""
    return df.distinct()


def group_max(df: DataFrame, keys: list[str], column: str, alias: str | None = None) -> DataFrame:
    """The greatest ``column`` per group of ``keys``."""
    return df.groupBy(*keys).agg(F.max(column).alias(alias or column))


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows of ``df`` (see also the sinks, which count while writing)."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def join_on_title(feed: DataFrame, catalog: DataFrame, left: str = "title", right: str = "tituloPrincipal",
                  how: str = "inner") -> DataFrame:
    """Equi-join across sources on exact title text (case, spaces and code points must agree).

    Many-to-many: namesake titles match each other. A NULL title matches nothing.
    """
    return feed.join(catalog, feed[left] == catalog[right], how)
