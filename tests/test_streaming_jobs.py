"""Streaming jobs on hand-built landed page files: reruns add nothing, new files are taken once."""

from __future__ import annotations

import datetime as dt
import os

import compare
from lakekit import schemas
from lakekit.plans import feeds, trusted
from lakekit.sources.keyed import KeyedTable, newest
from lakekit.streaming import jobs as stream

FILM = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in schemas.FILM_FIELDS)
PAGE_SCHEMA = (f"source_file string, page int, results array<struct<{FILM}>>, total_pages int, "
               "total_results int, fetched_at timestamp")


def _film(fid, votes, genres=(18,)):
    return {"adult": False, "backdrop_path": None, "genre_ids": list(genres), "id": fid, "original_language": "en",
            "original_title": f"F{fid}", "overview": "", "popularity": float(fid), "poster_path": None,
            "release_date": "2025-1-2", "title": f"F{fid}", "video": False, "vote_average": 5.0, "vote_count": votes}


def _pages(spark, day, films):
    path = f"/lake/RAW/TMDB/JSON/2025/9/{day}/filmes_populares_1.json"
    return spark.createDataFrame([(path, 1, films, 9, 180, dt.datetime(2025, 9, day, 3))], PAGE_SCHEMA)


def test_trusted_stream_rerun_and_new_files(spark, workdir):
    inbox, sink, ck = f"{workdir}/inbox", f"{workdir}/sink", f"{workdir}/ck"
    first = _pages(spark, 1, [_film(1, 10), _film(2, 20, (18, 35))])
    first.coalesce(1).write.parquet(inbox, mode="append")
    stream.run_trusted_popular_stream(stream.landed_stream(spark, inbox, first.schema), sink, ck)
    assert stream.read_trusted_popular_sink(spark, sink).count() == 3
    stream.run_trusted_popular_stream(stream.landed_stream(spark, inbox, first.schema), sink, ck)
    assert stream.read_trusted_popular_sink(spark, sink).count() == 3
    second = _pages(spark, 2, [_film(1, 11)])
    second.coalesce(1).write.parquet(inbox, mode="append")
    stream.run_trusted_popular_stream(stream.landed_stream(spark, inbox, first.schema), sink, ck)
    got = compare.rows_of_spark(stream.read_trusted_popular_sink(spark, sink))
    want = compare.rows_of_spark(trusted.trusted_feed(first.unionByName(second)))
    assert compare.same_rows(got, want)


def test_current_stream_keeps_the_latest_reading(spark, workdir):
    inbox, table, ck = f"{workdir}/inbox", f"{workdir}/current", f"{workdir}/ck"
    later = _pages(spark, 2, [_film(1, 11)])
    earlier = _pages(spark, 1, [_film(1, 10), _film(2, 20)])
    later.coalesce(1).write.parquet(inbox, mode="append")
    stream.run_film_current_stream(stream.landed_stream(spark, inbox, later.schema), table, ck)
    earlier.coalesce(1).write.parquet(inbox, mode="append")
    stream.run_film_current_stream(stream.landed_stream(spark, inbox, later.schema), table, ck)
    got = {r.id: r.vote_count for r in stream.read_film_current(spark, table).collect()}
    assert got == {1: 11, 2: 20}
    want = compare.rows_of_spark(feeds.upsert_current(None, later.unionByName(earlier)))
    assert compare.same_rows(compare.rows_of_spark(stream.read_film_current(spark, table)), want)


def test_quarantine_without_rejected_rows_is_empty(spark, workdir):
    log = spark.createDataFrame([("filmes_populares", 1, dt.datetime(2025, 9, 1), 200, '{"page": 1, "results": [{"id": 1}, 5]}')],
                                "resource string, page int, requested_at timestamp, status int, body string")
    log.write.parquet(f"{workdir}/inbox")
    stream.run_response_quarantine_stream(
        stream.landed_stream(spark, f"{workdir}/inbox", log.schema), f"{workdir}/pages", f"{workdir}/rejected", f"{workdir}/ck")
    assert stream.read_batches(spark, f"{workdir}/rejected", "resource string, page int, reason string").collect() == []
    assert stream.read_batches(spark, f"{workdir}/pages", "page int, results_count int").collect() == [(1, 2)]


def test_current_table_holds_one_row_per_film_after_many_batches(spark, workdir):
    inbox, table, ck = f"{workdir}/inbox", f"{workdir}/current", f"{workdir}/ck"
    for day in range(1, 5):
        pages = _pages(spark, day, [_film(1, day), _film(day + 1, 5)])
        pages.coalesce(1).write.parquet(inbox, mode="append")
        stream.run_film_current_stream(stream.landed_stream(spark, inbox, pages.schema), table, ck)
    assert sorted((r.id, r.vote_count) for r in stream.read_film_current(spark, table).collect()) == [
        (1, 4), (2, 5), (3, 5), (4, 5), (5, 5)]


def test_a_repeated_batch_leaves_the_table_and_its_readers_alone(spark, workdir):
    inbox, table = f"{workdir}/inbox", f"{workdir}/current"
    pages = _pages(spark, 1, [_film(n, n) for n in range(1, 40)])
    pages.coalesce(1).write.parquet(inbox)
    stream.run_film_current_stream(stream.landed_stream(spark, inbox, pages.schema), table, f"{workdir}/ck")
    held = stream.read_film_current(spark, table)
    # A checkpoint that was lost makes the stream process the same batch again.
    stream.run_film_current_stream(stream.landed_stream(spark, inbox, pages.schema), table, f"{workdir}/another")
    assert held.count() == stream.read_film_current(spark, table).count() == 39


def test_a_batch_rewrites_only_the_buckets_of_its_films(spark, workdir):
    table = KeyedTable(spark, f"{workdir}/keyed", "id int, n int", ["id"], buckets=8)
    assert len(table.merge(spark.range(100).selectExpr("CAST(id AS int) AS id", "0 AS n"), newest(["id"]))) == 8
    assert len(table.merge(spark.createDataFrame([(7, 1)], "id int, n int"), newest(["id"]))) == 1
    assert table.merge(spark.createDataFrame([], "id int, n int"), newest(["id"])) == []
    assert sorted(map(tuple, table.read().collect())) == [(i, int(i == 7)) for i in range(100)]


def _state_partitions(checkpoint):
    return len([p for p in os.listdir(f"{checkpoint}/state/0") if p.isdecimal()])


def test_current_stream_keeps_as_many_state_partitions_as_buckets(spark, workdir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    pages = _pages(spark, 1, [_film(n, n) for n in range(1, 40)])
    pages.coalesce(1).write.parquet(f"{workdir}/inbox")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        stream.run_film_current_stream(
            stream.landed_stream(spark, f"{workdir}/inbox", pages.schema), f"{workdir}/current", f"{workdir}/ck")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert _state_partitions(f"{workdir}/ck") == 16
    assert stream.read_film_current(spark, f"{workdir}/current").count() == 39
