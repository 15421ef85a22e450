"""Structured Streaming versions of the lake's incremental jobs.

Every job reads landed files as a file stream (new files are picked up as they land), keeps its progress and
state in a checkpoint folder, and writes to sinks that are exactly-once across restarts:

* :func:`run_trusted_popular_stream`: feed pages flattened as in TRUSTED into a Parquet file sink partitioned by
  ingestion date (the file sink's own log makes replays idempotent).
* :func:`run_film_current_stream`: per film, the latest reading held in the state store (a streaming ``max``
  over the reading struct); films that a batch changes are merged into the current table.
* :func:`run_pages_per_hour_stream`: landed page files per feed and UTC hour of arrival, late files included.
* :func:`run_response_quarantine_stream`: every API response judged alone; clean pages to one sink, rejected
  ones to a quarantine sink.
* :func:`run_credit_lines_stream`: whole CSV files parsed into records, bad files and lines quarantined.

Sinks that collect rows write each micro-batch into its own ``batch_id`` partition with dynamic partition
overwrite, so a batch replayed after a failure replaces its own output instead of adding to it. Sinks that keep a
current state are keyed tables (:mod:`lakekit.sources.keyed`): a batch brings only the keys that it changed, and
repeating it gives the same table without disturbing readers.

Each ``run_*`` function starts the query with an ``availableNow`` trigger, processes every file present and
returns; started again with the same checkpoint it continues with files that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.functions.lineage import path_date
from lakekit.functions.typing import utc_day
from lakekit.plans import feeds, trusted
from lakekit.schemas import RAW_DATE_COLUMNS, TRUSTED_FEED_COLUMNS
from lakekit.sources import csv_lines, responses
from lakekit.sources.keyed import KeyedTable, newest
from lakekit.sources.sinks import stored

_PARTITIONS = "spark.sql.shuffle.partitions"


def landed_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """A stream of landed rows from files arriving under ``path``."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_partitioned(path: str):
    """A ``foreachBatch`` writer that stores each micro-batch under its own ``batch_id`` partition."""
    def write(df: DataFrame, batch_id: int) -> None:
        rows = df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").partitionBy("batch_id")
        rows.option("partitionOverwriteMode", "dynamic").parquet(path)

    return write


def _run_keyed(changes: DataFrame, table: KeyedTable, checkpoint: str) -> None:
    """Merge the rows that each micro-batch changes into ``table``.

    The state has as many partitions as the table has buckets. Each is loaded and saved in every micro-batch, however
    few its rows, and their number stays as it was when the checkpoint was begun.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        # A merge reads its rows several times, and a cached batch would be computed again for a union with itself.
        table.merge(stored(batch, "batch"), newest(table.keys))

    spark = changes.sparkSession
    before = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, table.buckets)
    try:  # a query keeps the settings that it was started with
        query = (
            changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(merge).trigger(availableNow=True).start()
        )
    finally:
        spark.conf.set(_PARTITIONS, before)
    _await(query)


# -- TRUSTED popular, incrementally ---------------------------------------------------------------------------

def run_trusted_popular_stream(pages: DataFrame, sink: str, checkpoint: str) -> None:
    """Flatten streamed feed pages into the TRUSTED table at ``sink``, partitioned by ingestion date."""
    rows = trusted.trusted_feed(pages)
    query = (
        rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        .partitionBy(*RAW_DATE_COLUMNS).outputMode("append").trigger(availableNow=True).start()
    )
    _await(query)


def read_trusted_popular_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The streamed TRUSTED table, read through the sink's log (only committed files)."""
    return spark.read.parquet(sink).withColumns({c: F.col(c).cast("int") for c in RAW_DATE_COLUMNS}).select(
        *TRUSTED_FEED_COLUMNS
    )


# -- current reading per film ---------------------------------------------------------------------------------

def run_film_current_stream(pages: DataFrame, table: str, checkpoint: str) -> None:
    """Keep each film's latest reading as streaming state and in ``table``, one row per film."""
    _run_keyed(feeds.latest_readings(feeds.readings(pages)), _film_current(pages.sparkSession, table), checkpoint)


def _film_current(spark: SparkSession, table: str) -> KeyedTable:
    return KeyedTable(spark, table, "id int, title string, popularity double, vote_count int, vote_average double, "
                                    "release_date string, fetched_at timestamp, source_file string", ["id"])


def read_film_current(spark: SparkSession, table: str) -> DataFrame:
    """The current table: each film's latest reading."""
    return _film_current(spark, table).read()


# -- pages per hour of arrival -------------------------------------------------------------------------------

def page_arrivals(pages: DataFrame, feed: str) -> DataFrame:
    """One row per landed page file: feed, arrival time and whether it landed after its path's day."""
    day = path_date("source_file")
    return pages.select(
        F.lit(feed).alias("feed"), "fetched_at",
        F.coalesce(utc_day("fetched_at") > day, F.lit(False)).alias("late"),
    )


def run_pages_per_hour_stream(arrivals: DataFrame, table: str, checkpoint: str) -> None:
    """Count files per feed and UTC clock hour of arrival, keeping window counts as state.

    No watermark is set: a file arriving long after its hour still updates that hour, so nothing is dropped
    for lateness. ``table`` holds one row per feed and hour.
    """
    counts = arrivals.groupBy("feed", F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("files"), F.count(F.when(F.col("late"), 1)).alias("late_files")
    ).select("feed", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "files", "late_files")
    _run_keyed(counts, _page_hours(arrivals.sparkSession, table), checkpoint)


def _page_hours(spark: SparkSession, table: str) -> KeyedTable:
    columns = "feed string, window_start timestamp, window_end timestamp, files bigint, late_files bigint"
    return KeyedTable(spark, table, columns, ["feed", "window_start"], buckets=4)


def read_pages_per_hour(spark: SparkSession, table: str) -> DataFrame:
    """Files that arrived per feed and hour."""
    return _page_hours(spark, table).read()


# -- API responses ------------------------------------------------------------------------------------------

def run_response_quarantine_stream(log: DataFrame, pages_sink: str, quarantine_sink: str, checkpoint: str) -> None:
    """Judge streamed responses: clean pages to ``pages_sink``, rejected ones to ``quarantine_sink``."""
    pages_writer = _batch_partitioned(pages_sink)
    quarantine_writer = _batch_partitioned(quarantine_sink)

    def route(batch: DataFrame, batch_id: int) -> None:
        judged = responses.with_reason(batch).persist()
        try:
            pages_writer(responses.parse_clean_pages(judged.where(F.col("reason").isNull()).drop("reason")), batch_id)
            quarantine_writer(
                judged.where(F.col("reason").isNotNull()).select("resource", "page", "requested_at", "status", "reason"),
                batch_id,
            )
        finally:
            judged.unpersist()

    query = (
        log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)
        .trigger(availableNow=True).start()
    )
    _await(query)


# -- CSV files ----------------------------------------------------------------------------------------------

def run_credit_lines_stream(lines: DataFrame, records_sink: str, quarantine_sink: str, checkpoint: str) -> None:
    """Parse streamed CSV files (each arriving whole) into records; quarantine rejected lines."""
    records_writer = _batch_partitioned(records_sink)
    quarantine_writer = _batch_partitioned(quarantine_sink)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            records_writer(csv_lines.parse_credit_lines(batch), batch_id)
            quarantine_writer(csv_lines.reject_credit_lines(batch), batch_id)
        finally:
            batch.unpersist()

    query = (
        lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)
        .trigger(availableNow=True).start()
    )
    _await(query)


def read_batches(spark: SparkSession, table: str, schema: str | T.StructType) -> DataFrame:
    """Rows of every micro-batch written by a ``foreachBatch`` sink, without the batch column.

    ``schema`` names the columns with their types, so that a sink that has received no rows reads as empty.
    """
    return spark.read.schema(schema).parquet(table).drop("batch_id")
