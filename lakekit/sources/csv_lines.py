"""Parse raw lines of landed CSV files into text records, and quarantine what cannot be parsed.

Input is one row per line: ``source_file``, 1-based ``line_no`` and ``line``. A file is accepted when its
first line, less one trailing carriage return, is the expected header under the chosen delimiter; a file
exported with the wrong delimiter fails that check and all of its lines are quarantined with reason
``header``. In an accepted file every later non-blank line is a record: it is split on the delimiter outside
double quotes, quoted fields lose their enclosing quotes and their doubled quotes become one, and an empty
unquoted field is NULL. Lines with an odd number of quotes (``quote``) or the wrong field count (``fields``)
are quarantined.

A line is cut at its quotes first: only in every other part, outside quotes, is the delimiter one. This takes time in
proportion to the line's length, however damaged it is. The header check is a join of every line with one flag row
per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.schemas import MOVIE_CSV_COLUMNS


_MARK = "\x01"  # a control character; marks delimiters outside quotes, and itself where the text has one


def _split_fields(text: Column, sep: str) -> Column:
    """The fields of a line with an even number of quotes."""
    marked = F.replace(text, F.lit(_MARK), F.lit(f"{_MARK}-"))
    parts = F.transform(F.split(marked, '"'), lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(sep), F.lit(f"{_MARK}|"))).otherwise(part))
    fields = F.split(F.array_join(parts, '"'), f"{_MARK}[|]")
    return F.transform(fields, lambda field: F.replace(field, F.lit(f"{_MARK}-"), F.lit(_MARK)))


def _classified(lines: DataFrame, columns: list[str], sep: str) -> DataFrame:
    text = F.regexp_replace("line", r"\r\z", "")
    lines = lines.select("source_file", "line_no", "line", text.alias("text")).dropDuplicates(["source_file", "line_no"])
    header = sep.join(columns)
    flags = lines.where(F.col("line_no") == 1).select(
        "source_file", (F.col("text") == F.lit(header)).alias("header_ok")
    )
    fields = _split_fields(F.col("text"), sep)
    quotes = F.length("text") - F.length(F.regexp_replace("text", '"', ""))
    blank = F.trim(F.col("text")) == ""
    reason = (
        F.when(~F.coalesce(F.col("header_ok"), F.lit(False)), "header")
        .when(F.col("line_no") == 1, None)
        .when(blank, None)
        .when(quotes % 2 == 1, "quote")
        .when(F.size(fields) != len(columns), "fields")
    )
    kind = (
        F.when(~F.coalesce(F.col("header_ok"), F.lit(False)), "rejected")
        .when(F.col("line_no") == 1, "header")
        .when(blank, "blank")
        .when(reason.isNotNull(), "rejected")
        .otherwise("record")
    )
    return lines.join(flags, "source_file", "left").select(
        "source_file", "line_no", "line", "text", fields.alias("fields"), reason.alias("reason"), kind.alias("kind")
    )


def _unquote(field):
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return (
        F.when(field == "", F.lit(None).cast("string"))
        .when(quoted, F.regexp_replace(inner, '""', '"'))
        .otherwise(field)
    )


def parse_credit_lines(lines: DataFrame, columns: list[str] = MOVIE_CSV_COLUMNS, sep: str = "|") -> DataFrame:
    """Records of accepted files as text columns under the header names, plus ``source_file`` and ``line_no``."""
    rows = _classified(lines, columns, sep).where(F.col("kind") == "record")
    return rows.select(
        *[_unquote(F.col("fields")[i]).alias(c) for i, c in enumerate(columns)], "source_file", "line_no"
    )


def reject_credit_lines(lines: DataFrame, columns: list[str] = MOVIE_CSV_COLUMNS, sep: str = "|") -> DataFrame:
    """Quarantined lines with file, line number, reason (``header``, ``quote``, ``fields``) and raw text."""
    return _classified(lines, columns, sep).where(F.col("kind") == "rejected").select(
        "source_file", "line_no", "reason", "line"
    )


def line_kinds(lines: DataFrame, columns: list[str] = MOVIE_CSV_COLUMNS, sep: str = "|") -> DataFrame:
    """Line counts per kind (record, rejected, header, blank): the four add up to all lines."""
    return _classified(lines, columns, sep).groupBy("kind").count()
