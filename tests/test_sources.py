"""Readers of the RAW zone: declared JSON pages, inferred CSV types and the paged feed source."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

import compare
from lakekit.plans import trusted
from lakekit.schemas import MOVIE_CSV_COLUMNS
from lakekit.sources import paged
from lakekit.sources.files import csv_scan_inferred, json_pages_scan, read_landed
from lakekit.sources.responses import scan_page_files


def test_landed_json_pages_round_trip(spark, data_dir, workdir):
    """Pages written as one JSON document per file read back to the same TRUSTED rows."""
    pages = read_landed(spark, f"{data_dir}/sf0.001", "popular_pages").collect()
    names = {}
    for i, row in enumerate(pages):
        doc = {"page": row.page, "total_pages": row.total_pages, "total_results": row.total_results,
               "dates": {"minimum": "2025-01-01"},
               "results": None if row.results is None else [r.asDict(recursive=True) for r in row.results]}
        name = f"filmes_populares_{i}.json"
        names[name] = row.source_file
        with open(os.path.join(workdir, name), "w", encoding="utf-8") as f:
            json.dump(doc, f, indent=4, ensure_ascii=False)
    with open(os.path.join(workdir, "lista_de_generos_1.json"), "w") as f:
        json.dump({"genres": []}, f)
    read = json_pages_scan(spark, workdir, prefix="filmes_populares")
    assert read.count() == len(pages)
    mapping = spark.createDataFrame(list(names.items()), "name string, original string")
    relabelled = read.withColumn("name", F.regexp_extract("source_file", r"([^/]+)$", 1)).join(mapping, "name").drop(
        "source_file").withColumnRenamed("original", "source_file")
    got = compare.rows_of_spark(trusted.trusted_feed(relabelled))
    want = compare.rows_of_spark(trusted.trusted_feed(read_landed(spark, f"{data_dir}/sf0.001", "popular_pages")))
    assert compare.same_rows(got, want)


def test_inferred_csv_keeps_token_columns_as_text(spark, workdir):
    path = os.path.join(workdir, "m.csv")
    rows = ["|".join(MOVIE_CSV_COLUMNS), "tt1|T|T|2001|\\N|Drama|7.5|10|actor|\\N|A|1950|\\N|actor|tt2",
            "tt2|U|U|2002|95|Drama|6.0|20|actor|X|B|1960|2000|actor|tt1"]
    with open(path, "w") as f:
        f.write("\n".join(rows) + "\n")
    types = dict(csv_scan_inferred(spark, path).dtypes)
    assert types["anoLancamento"] == "int" and types["notaMedia"] == "double"
    assert types["tempoMinutos"] == "string" and types["anoFalecimento"] == "string"


def _write_pages(folder, resource, total, count):
    for p in range(1, count + 1):
        # Made-up page bodies for the test.
        body = {"page": p, "total_pages": total, "results": [{"id": p * 10, "title": f"Film {p}"}]}
        with open(os.path.join(folder, f"{resource}_{p}.json"), "w") as f:
            json.dump(body, f)


def test_paged_source_reads_every_page_once(spark, workdir):
    paged.register(spark)
    _write_pages(workdir, "filmes_populares", total=7, count=7)
    df = (spark.read.format("paged_feed").option("root", workdir).option("resource", "filmes_populares")
          .option("pages_per_partition", "3").load())
    rows = df.collect()
    assert sorted(r.page for r in rows) == list(range(1, 8))
    assert all(r.status == 200 and json.loads(r.body)["page"] == r.page for r in rows)
    assert df.rdd.getNumPartitions() == 3


def test_paged_source_stops_at_the_cap(spark, workdir):
    paged.register(spark)
    _write_pages(workdir, "filmes_em_cartaz", total=50000, count=4)
    df = (spark.read.format("paged_feed").option("root", workdir).option("resource", "filmes_em_cartaz")
          .option("max_pages", "4").load())
    assert sorted(r.page for r in df.collect()) == [1, 2, 3, 4]


def test_paged_source_fails_on_a_page_that_keeps_failing(spark, workdir):
    paged.register(spark)
    _write_pages(workdir, "filmes_populares", total=3, count=2)
    df = (spark.read.format("paged_feed").option("root", workdir).option("resource", "filmes_populares")
          .option("retries", "1").option("backoff", "0").load())
    with pytest.raises(Exception):
        df.collect()


def test_truncated_page_file_is_quarantined(spark, workdir):
    # Made-up page files for the test; the second one is cut off mid-document.
    docs = {
        "filmes_populares_1.json": json.dumps({"page": 1, "results": [{"id": 1, "title": "A"}], "total_pages": 2}),
        "filmes_populares_2.json": '{"page": 2, "results": [{"id": 2, "ti',
        "filmes_populares_3.json": "   ",
        "lista_de_generos_1.json": json.dumps({"genres": []}),
    }
    for name, text in docs.items():
        with open(os.path.join(workdir, name), "w") as f:
            f.write(text)
    pages, rejected = scan_page_files(spark, workdir, prefix="filmes_populares")
    assert [r.page for r in pages.collect()] == [1]
    assert sorted((r.source_file.rsplit("/", 1)[-1], r.reason) for r in rejected.collect()) == [
        ("filmes_populares_2.json", "malformed"), ("filmes_populares_3.json", "empty")]


def test_paged_source_reads_all_pages_of_a_long_feed(spark, workdir):
    paged.register(spark)
    _write_pages(workdir, "filmes_populares", total=603, count=603)
    feed = spark.read.format("paged_feed").option("root", workdir).option("resource", "filmes_populares").load()
    assert feed.count() == 603


def test_first_page_must_tell_the_page_count(workdir):
    # A made-up page that lacks the count.
    with open(os.path.join(workdir, "lista_1.json"), "w", encoding="utf-8") as f:
        f.write('{"genres": []}')
    options = {"root": workdir, "resource": "lista"}
    with pytest.raises(ValueError):
        paged.PagedFeedReader(options).partitions()
    assert len(paged.PagedFeedReader({**options, "single_page": "true"}).partitions()) == 1
