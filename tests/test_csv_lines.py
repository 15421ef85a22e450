"""Raw CSV line parsing: header check, quoting, field counts and the line-accounting law."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from lakekit.schemas import MOVIE_CSV_COLUMNS
from lakekit.sources import csv_lines
from lakekit.sources.files import csv_scan

HEADER = "|".join(MOVIE_CSV_COLUMNS)


def _record(*fields):
    vals = list(fields) + ["x"] * (15 - len(fields))
    return "|".join(vals)


def lines_df(spark):
    good = "/lake/RAW/Local/CSV/Movies/2025/9/3/movies_1.csv"
    comma = "/lake/RAW/Local/CSV/Movies/2025/9/3/movies_2.csv"
    rows = [
        (good, 1, HEADER + "\r"),
        (good, 2, _record("tt1", '"Quote ""inside"" | pipe"', "Orig", "", "\\N")),
        (good, 3, ""),
        (good, 4, _record("tt2", '"unclosed')),
        (good, 5, _record("tt3") + "|extra"),
        (good, 6, _record("tt4", "Crème") + "\r"),
        (good, 7, "   "),
        (comma, 1, ",".join(MOVIE_CSV_COLUMNS)),
        (comma, 2, ",".join(["tt5"] * 15)),
    ]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def test_records_and_rejections(spark):
    lines = lines_df(spark)
    records = {r.line_no: r for r in csv_lines.parse_credit_lines(lines).collect()}
    assert set(records) == {2, 6}
    assert records[2].tituloPincipal == 'Quote "inside" | pipe'
    assert records[2].anoLancamento is None and records[2].tempoMinutos == "\\N"
    assert records[6].tituloPincipal == "Crème" and records[6].titulosMaisConhecidos == "x"
    rejected = {(r.source_file[-5:], r.line_no): r.reason for r in csv_lines.reject_credit_lines(lines).collect()}
    assert rejected == {("1.csv", 4): "quote", ("1.csv", 5): "fields", ("2.csv", 1): "header", ("2.csv", 2): "header"}


def test_every_line_is_accounted_for(spark):
    lines = lines_df(spark)
    kinds = {r["kind"]: r["count"] for r in csv_lines.line_kinds(lines).collect()}
    assert sum(kinds.values()) == lines.count()
    assert kinds == {"record": 2, "rejected": 4, "header": 1, "blank": 2}


def test_round_trip_through_the_csv_reader(spark, workdir):
    text = [HEADER, _record("tt1", '"A ""quoted"" | title"', "Ünïcode"), _record("tt2", "Plain")]
    path = os.path.join(workdir, "movies.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(text) + "\n")
    read = csv_scan(spark, path, MOVIE_CSV_COLUMNS).drop("source_file")
    lines = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(text)], "source_file string, line_no bigint, line string")
    parsed = csv_lines.parse_credit_lines(lines).drop("source_file", "line_no")
    assert sorted(map(tuple, read.collect())) == sorted(map(tuple, parsed.collect()))
    assert read.where(F.col("id") == "tt1").first().tituloPincipal == 'A "quoted" | title'


def test_wrong_delimiter_fails_loudly(spark, workdir):
    path = os.path.join(workdir, "comma.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(MOVIE_CSV_COLUMNS) + "\n" + ",".join(["v"] * 15) + "\n")
    try:
        csv_scan(spark, path, MOVIE_CSV_COLUMNS).collect()
    except Exception as exc:
        assert "CSV" in str(exc) or "header" in str(exc).lower() or "malformed" in str(exc).lower()
    else:
        raise AssertionError("a comma file read with a pipe delimiter must fail")


def test_long_damaged_lines_take_time_in_proportion(spark):
    header = "|".join(MOVIE_CSV_COLUMNS)
    rows = [("f", 1, header), ("f", 2, "|" * 1_000_000), ("f", 3, '"|"' * 300_000), ("f", 4, "\x01|\x01-" + "|" * 13)]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    began = time.monotonic()
    assert {(r["line_no"], r["reason"]) for r in csv_lines.reject_credit_lines(lines).collect()} == {(2, "fields"), (3, "fields")}
    assert time.monotonic() - began < 60
    kept = csv_lines.parse_credit_lines(lines).first()
    assert (kept["id"], kept["tituloPincipal"], kept["tituloOriginal"]) == ("\x01", "\x01-", None)
