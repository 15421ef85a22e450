"""Batch-by-batch maintenance of the current table and the vote history equals the whole-table jobs."""

from __future__ import annotations

import datetime as dt

import random

from pyspark.sql import functions as F

import compare
from lakekit.functions.typing import utc_day
from lakekit.plans import feeds
from lakekit.sources.files import read_landed


def _days(pages):
    return sorted(r.d for r in pages.select(utc_day("fetched_at").alias("d")).distinct().collect())


def test_current_table_merges_in_any_order(spark, data_dir):
    pages = read_landed(spark, f"{data_dir}/odd", "popular_pages")
    whole = compare.rows_of_spark(feeds.upsert_current(None, pages))
    days = _days(pages)
    order = days[:]
    random.Random(5).shuffle(order)
    current = None
    for d in order + order[:2]:  # the first two days are merged a second time
        current = feeds.upsert_current(current, pages.where(utc_day("fetched_at") == F.lit(d))).checkpoint()
    assert compare.same_rows(compare.rows_of_spark(current), whole)


def test_vote_history_applied_day_by_day(spark, data_dir):
    pages = read_landed(spark, f"{data_dir}/odd", "popular_pages")
    readings = feeds.elements(pages, ("source_file", "fetched_at"), ["vote_count", "vote_average"])
    whole = compare.rows_of_spark(feeds.film_vote_history(readings))
    history = None
    for d in _days(pages):
        batch = readings.where(utc_day("fetched_at") == F.lit(d))
        history = feeds.apply_vote_batch(history, batch).checkpoint()
    assert compare.same_rows(compare.rows_of_spark(history), whole)


def test_closed_versions_are_written_once(spark, workdir):
    rows = [(1, dt.datetime(2025, 9, day, 3), day, 5.0) for day in range(1, 6)] + [(2, dt.datetime(2025, 9, 1), 7, 6.0)]
    readings = spark.createDataFrame(rows, "id int, fetched_at timestamp, vote_count int, vote_average double")
    got = feeds.vote_history_by_day(readings, f"{workdir}/history")
    assert compare.same_rows(compare.rows_of_spark(got), compare.rows_of_spark(feeds.film_vote_history(readings)))
    assert spark.read.parquet(f"{workdir}/history").where("NOT is_current").count() == 4


def test_repeated_and_missing_readings_by_day(spark, workdir):
    def at(day, hour):
        return dt.datetime(2025, 9, day, hour)

    rows = [(1, at(1, 3), 10, 5.0), (1, at(1, 3), 10, 5.0), (1, at(1, 3), None, None), (1, at(2, 3), 10, 5.0), (1, at(4, 3), None, 5.0),
            (2, at(2, 1), None, None), (2, at(2, 5), None, None), (2, at(3, 1), None, None), (None, at(3, 1), 1, 1.0), (3, None, 1, 1.0)]
    readings = spark.createDataFrame(rows, "id int, fetched_at timestamp, vote_count int, vote_average double")
    got = feeds.vote_history_by_day(readings, f"{workdir}/history")
    want = [(1, None, None, at(1, 3), at(1, 3), False), (1, 10, 5.0, at(1, 3), at(4, 3), False), (1, None, 5.0, at(4, 3), None, True),
            (2, None, None, at(2, 1), None, True)]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
