"""The strict typing rules, list splitting and path dates on hand-built values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakekit.functions.lineage import path_date, path_date_parts
from lakekit.functions.typing import clean_items, parse_bigint, parse_date, parse_double, parse_int, split_list


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_int_rule(spark):
    values = ["\\N", "", " 7 ", "12.5", "99999999999", "-3", "+4", None, "1e3", "2147483647", "2147483648", "٣"]
    assert _one_col(spark, values, parse_int) == [None, None, 7, None, None, -3, 4, None, None, 2147483647, None, None]


def test_bigint_rule(spark):
    assert _one_col(spark, ["99999999999", "9223372036854775808", " 5"], parse_bigint) == [99999999999, None, 5]


def test_double_rule(spark):
    values = ["7.3", " 6 ", ".5", "5.", "\\N", "", "1e3", "NaN", "-2.25", "abc"]
    assert _one_col(spark, values, parse_double) == [7.3, 6.0, 0.5, 5.0, None, None, None, None, -2.25, None]


def test_date_rule(spark):
    values = ["", "2025-02-30", "2025-9-3", "2024-02-29", " 2025-09-03", "2025/09/03", None, "2025-13-01", "25-09-03"]
    want = [None, None, dt.date(2025, 9, 3), dt.date(2024, 2, 29), None, None, None, None, None]
    assert _one_col(spark, values, parse_date) == want


def test_split_keeps_items_as_they_are(spark):
    got = _one_col(spark, ["a, b,", "Drama", None, "", "\\N", "x ,y"], split_list)
    assert got == [["a", "b", ""], ["Drama"], None, [""], ["\\N"], ["x ", "y"]]
    cleaned = _one_col(spark, ["a, \\N,,b"], lambda c: clean_items(split_list(c)))
    assert cleaned == [["a", "b"]]


def test_path_dates(spark):
    paths = [
        "/lake/RAW/TMDB/JSON/2025/9/3/filmes_populares_1.json",
        "/lake/RAW/TMDB/JSON/2025/10/31/x.json",
        "/lake/RAW/TMDB/JSON/backfill/2025-09-03/x.json",
        "/lake/RAW/TMDB/JSON/2025/2/30/x.json",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    y, m, d = path_date_parts("p")
    rows = df.select(y, m, d, path_date("p")).collect()
    assert [tuple(r) for r in rows] == [
        (2025, 9, 3, dt.date(2025, 9, 3)),
        (2025, 10, 31, dt.date(2025, 10, 31)),
        (None, None, None, None),
        (2025, 2, 30, None),
    ]
    assert df.select(F.lit(1)).count() == 4


def test_trailing_line_breaks_are_not_part_of_numbers_or_dates(spark):
    df = spark.createDataFrame([("12\n", "1.5\n", "2024-01-05\n")], "i string, d string, t string")
    assert tuple(df.select(parse_int("i"), parse_double("d"), parse_date("t")).first()) == (None, None, None)
