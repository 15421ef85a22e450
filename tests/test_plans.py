"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from lakekit import jobs
from lakekit.plans import feeds, trusted
from lakekit.sources.files import json_scan_inferred, read_landed
from lakekit.sources.sinks import read_dated, write_dated


def plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: (.*)", plan(df))


def test_genre_lookup_is_broadcast(spark, data_dir):
    assert "BroadcastHashJoin" in plan(jobs.dim_movie(spark, f"{data_dir}/sf0.01"))


def test_transforms_stay_in_the_jvm(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for name in ("trusted_movies", "trusted_popular", "films_view", "focus_genre_share", "genre_pair_cooccurrence",
                 "csv_scan_credit_lines", "film_vote_history"):
        df = getattr(jobs, name)(spark, root)
        df.collect()
        text = plan(df)
        assert "EvalPython" not in text and "MapInPandas" not in text, name
        assert re.search(r"\* (Generate|Project|Filter|HashAggregate)", text), name


def test_feed_scans_read_only_needed_fields(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for name in ("focus_genre_share", "film_daily_readings", "title_match_report", "now_playing_window_check"):
        for schema in read_schemas(getattr(jobs, name)(spark, root)):
            assert "overview" not in schema and "backdrop_path" not in schema, (name, schema)


def test_credit_scans_are_pruned(spark, data_dir):
    schemas = read_schemas(jobs.genre_runtime_stats(spark, f"{data_dir}/sf0.01"))
    assert schemas and all("nomeArtista" not in s and "personagem" not in s for s in schemas)


def test_dated_reads_prune_partitions(spark, data_dir, workdir):
    pages = read_landed(spark, f"{data_dir}/sf0.001", "popular_pages")
    write_dated(trusted.trusted_feed(pages), f"{workdir}/t")
    day = read_dated(spark, f"{workdir}/t").where((F.col("ano_raw") == 2025) & (F.col("mes_raw") == 10))
    text = plan(day)
    assert re.search(r"PartitionFilters: \[.*ano_raw", text)


def test_rating_pairs_are_not_compared_with_each_other(spark, data_dir):
    tree = plan(jobs.rating_consistency(spark, f"{data_dir}/sf0.01"))
    assert "Exchange" not in tree[:tree.index("Join")]


def test_readings_with_one_title_give_facts_without_comparing_them(spark, data_dir):
    tree = plan(jobs.fact_popular(spark, f"{data_dir}/sf0.01"))
    assert "Exchange" not in tree[:tree.index("Join")]


def test_a_day_of_votes_is_shuffled_once(spark):
    history = spark.createDataFrame([], "id int, vote_count int, vote_average double, valid_from timestamp")
    day = spark.createDataFrame([], "id int, fetched_at timestamp, vote_count int, vote_average double")
    tree = plan(feeds.apply_vote_batch(history.repartition(2), day.repartition(2), one_day=True))
    assert len(re.findall(r"Arguments: hashpartitioning", tree)) == 1


def test_namesakes_are_counted_before_titles_meet(spark, data_dir):
    assert "distinct credit_id" not in plan(jobs.title_match_report(spark, f"{data_dir}/sf0.01"))


def test_breakdown_counts_titles_and_artists_apart(spark, data_dir):
    assert ") Expand" not in plan(jobs.credit_breakdown(spark, f"{data_dir}/sf0.01"))


def test_small_json_files_are_inferred_by_several_tasks(spark, workdir):
    spark.range(80).selectExpr("to_json(struct(id))").repartition(80).write.mode("append").text(workdir)
    context = spark.sparkContext
    context.setJobGroup("infer", "infer")
    assert json_scan_inferred(spark, workdir).schema.simpleString() == "struct<id:bigint>"
    context.setJobGroup("other", "other")
    tracker = context.statusTracker()
    jobs_run = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("infer")]
    assert max(tracker.getStageInfo(s).numTasks for job in jobs_run for s in job.stageIds) > 1
