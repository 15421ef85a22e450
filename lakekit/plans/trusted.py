"""RAW to TRUSTED: typed, flattened tables with source lineage.

* Credit exports (movies, series): the numeric columns are typed by the strict rule of
  :mod:`lakekit.functions.typing`, the misspelt ``tituloPincipal`` header is corrected, and the packed list
  columns are exploded into their per-row Cartesian product. Nothing is deduplicated.
* Feed pages (popular, now playing): one row per film and genre id, with a typed release date and the
  ingestion date of each row's own file.
* Genre documents: one row per genre element, with lineage.

Everything here is narrow (no shuffle); the only wide step in TRUSTED is the dated write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit import schemas
from lakekit.functions.lineage import with_raw_date
from lakekit.functions.typing import parse_date, parse_double, parse_int, split_list
from lakekit.operators.generate import explode_product, explode_struct_fields
from lakekit.operators.relational import rename_columns


def typed_credits(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Type the numeric credit columns and rename ``tituloPincipal``; other text is unchanged."""
    out = []
    for c in columns:
        if c in schemas.INT_COLUMNS:
            out.append(parse_int(c).alias(c))
        elif c in schemas.DOUBLE_COLUMNS:
            out.append(parse_double(c).alias(c))
        else:
            out.append(F.col(c))
    return rename_columns(raw.select(*out), {"tituloPincipal": "tituloPrincipal"})


def _token_to_null(df: DataFrame, token: str | None) -> DataFrame:
    """Turn text equal to the missing-value token into NULL, in every text column."""
    if token is None:
        return df
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(F.col(c) != F.lit(token), F.col(c)) for c in text})


def trusted_movies(raw: DataFrame, keep_empty: bool = False, null_token: str | None = None) -> DataFrame:
    """The TRUSTED movies table: one row per credit and combination of its four list items.

    By default a NULL list drops the credit and ``\\N`` stays text. ``keep_empty`` keeps such credits with a
    NULL item; ``null_token`` turns text equal to the token into NULL after exploding, so no credit is lost
    to it.
    """
    rows = explode_product(typed_credits(raw, schemas.MOVIE_CSV_COLUMNS), schemas.MOVIE_LIST_COLUMNS, keep_empty)
    return _token_to_null(rows, null_token)


def trusted_series(raw: DataFrame, keep_empty: bool = False, null_token: str | None = None) -> DataFrame:
    """The TRUSTED series table; ``generoArtista`` is copied as text, not exploded. Options as movies."""
    rows = explode_product(typed_credits(raw, schemas.SERIES_CSV_COLUMNS), schemas.SERIES_LIST_COLUMNS, keep_empty)
    return _token_to_null(rows, null_token)


def movie_rows_exist() -> F.Column:
    """True for credit rows that give at least one TRUSTED movies row.

    Splitting a non-NULL text always yields at least one item, so a credit survives the explode exactly when
    its four list columns are non-NULL. Jobs that only need per-credit values (title, runtime, rating) use
    this test instead of exploding and deduplicating again.
    """
    cond = F.lit(True)
    for c in schemas.MOVIE_LIST_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def credit_genre_rows(raw: DataFrame, columns: list[str], list_columns: list[str]) -> DataFrame:
    """Typed credits with one row per ``genero`` item, only for credits that give TRUSTED rows.

    The distinct rows equal the distinct ``(columns, genero)`` projections of the exploded TRUSTED table:
    the other lists only decide whether a credit yields rows at all (a non-NULL list always has an item), so
    their product is never built.
    """
    exists = F.lit(True)
    for c in list_columns:
        exists = exists & F.col(c).isNotNull()
    typed = typed_credits(raw.where(exists), columns)
    return typed.withColumn("genero", F.explode(split_list("genero")))


FILM_FIELD_NAMES = [f.name for f in schemas.FILM_FIELDS]


def feed_elements(pages: DataFrame, keep: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """One row per ``results`` element of each page with the element ``fields`` (all by default) as columns.

    NULL or empty results give nothing. Only the requested fields are read from the scan.
    """
    keep = keep if keep is not None else ["source_file"]
    return explode_struct_fields(pages, "results", fields or FILM_FIELD_NAMES, keep)


def trusted_feed(pages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Feed pages to film-by-genre rows with a typed release date and ingestion-date lineage.

    An element with NULL or empty ``genre_ids`` is dropped; repeated films and repeated genre ids give a
    row each time. ``columns`` selects the output columns (all of the TRUSTED table by default); only the
    element fields they need are read.
    """
    columns = columns or schemas.TRUSTED_FEED_COLUMNS
    fields = [f for f in FILM_FIELD_NAMES if f in columns or f == "genre_ids"]
    films = feed_elements(pages, ["source_file"], fields)
    rows = films.select(*[c for c in films.columns if c != "genre_ids"], F.explode("genre_ids").alias("genre_id"))
    if "release_date" in columns:
        rows = rows.withColumn("release_date", parse_date("release_date"))
    if any(c in columns for c in schemas.RAW_DATE_COLUMNS):
        rows = with_raw_date(rows)
    return rows.select(*columns)


def trusted_genres(docs: DataFrame) -> DataFrame:
    """Genre documents to the lookup table: one row per element, with lineage; nothing is deduplicated."""
    rows = docs.select("source_file", F.explode("genres").alias("g")).select(
        F.col("g.id").alias("genre_id"), F.col("g.name").alias("genre_name"), "source_file"
    )
    return with_raw_date(rows)


def genre_lookup(genres: DataFrame) -> DataFrame:
    """Distinct ``(genre_id, genre_name)`` pairs over all documents; an id with several names keeps each."""
    return genres.select("genre_id", "genre_name").distinct()
