"""Column expressions that type the landed text.

The landed exports carry every field as text, with ``\\N`` as the missing-value token, stray spaces, fractions
and overflows. These helpers turn such text into typed columns without raising, so one bad value never fails a
job: anything that does not match the strict rule becomes NULL. All of them are plain Spark expressions and
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export's missing-value token, kept as text in every landed column.
NULL_TOKEN = "\\N"

# Separator of the packed list columns: a comma followed by any white space.
LIST_SEPARATOR = r",\s*"

_INT_TEXT = r"^[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_DATE_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column) -> Column:
    """Trimmed, optionally signed digits within 32 bits, else NULL (``\\N``, empty, ``12.5``, overflow)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def parse_bigint(c: str | Column) -> Column:
    """Trimmed, optionally signed digits within 64 bits, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_INT_TEXT), t.try_cast("bigint"))


def parse_double(c: str | Column) -> Column:
    """Trimmed decimal text (``7``, ``-1.5``, ``.5``), else NULL; no exponents, NaN or infinity."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def parse_date(c: str | Column) -> Column:
    """A dash-separated 4-digit year, 1-2 digit month and 1-2 digit day naming a real date, else NULL.

    ``2025-9-3`` is accepted; ``2024-02-30``, empty text and surrounding spaces are not.
    """
    s = _col(c)
    padded = F.concat_ws(
        "-",
        F.regexp_extract(s, _DATE_TEXT, 1),
        F.lpad(F.regexp_extract(s, _DATE_TEXT, 2), 2, "0"),
        F.lpad(F.regexp_extract(s, _DATE_TEXT, 3), 2, "0"),
    )
    return F.when(s.rlike(_DATE_TEXT), padded.try_cast("date"))


def split_list(c: str | Column) -> Column:
    """Split a packed list on a comma followed by any white space.

    Items are kept as they are: ``\\N`` is an item, empty items and spaces before a comma survive. A NULL list
    gives a NULL array, which ``explode`` turns into no rows.
    """
    return F.split(_col(c), LIST_SEPARATOR)


def clean_items(arr: Column) -> Column:
    """Drop ``\\N`` and empty items from a split list."""
    return F.filter(arr, lambda x: (x != F.lit(NULL_TOKEN)) & (x != F.lit("")))


def without_empty(arr: Column) -> Column:
    """Drop empty items from a split list."""
    return F.filter(arr, lambda x: x != F.lit(""))


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def hours_since_midnight(ts: str | Column, day: str | Column) -> Column:
    """Hours from UTC midnight of ``day`` to timestamp ``ts``, as a double."""
    midnight_us = F.unix_date(_col(day)).cast("bigint") * F.lit(86_400_000_000)
    return (F.unix_micros(_col(ts)) - midnight_us) / F.lit(3_600_000_000.0)
