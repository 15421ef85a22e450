"""The lake refresh end to end: rerun safety, resume after a stop, day reload and catalog access."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import compare
from lakekit import jobs
from lakekit.plans import lake, trusted
from lakekit.plans.films import focus_genre_share
from lakekit.plans.trusted_sql import CATALOG_REGISTER, LAKE_REFRESH
from lakekit.sources.files import read_landed
from lakekit.sources.sinks import read_dated, write_dated


def _counts(df):
    return {r.table_name: r.rows for r in df.collect()}


def test_refresh_rerun_and_catalog(spark, data_dir, workdir):
    root = f"{data_dir}/sf0.001"
    first = _counts(lake.lake_refresh(spark, root, workdir))
    want = dict(compare.duck(root).execute(LAKE_REFRESH).fetchall())
    assert first == want
    second = _counts(lake.lake_refresh(spark, root, workdir))
    assert second == first
    for t, n in first.items():
        db = "trusted" if t in lake.TRUSTED_TABLES else "refined"
        assert spark.table(f"{db}.{t}").count() == n
    dated = [r.name for r in spark.catalog.listColumns("trusted.movies_populares") if r.isPartition]
    assert dated == ["ano_raw", "mes_raw", "dia_raw"]
    lake.define_films_view(spark)
    by_sql = sorted(map(tuple, lake.focus_genre_share_sql(spark).collect()))
    by_df = sorted(map(tuple, jobs.focus_genre_share(spark, root).collect()))
    assert compare.same_rows(by_sql, by_df)


def test_resume_after_stop(spark, data_dir, workdir):
    root = f"{data_dir}/sf0.001"
    done = lake.refresh_tables(spark, root, workdir, tables=["movies", "series"])
    assert set(done) == {"movies", "series"}
    # A write that stopped half-way leaves files without a completion marker behind.
    partial = lake.table_path(workdir, "movies_populares")
    os.makedirs(partial, exist_ok=True)
    with open(os.path.join(partial, "part-00000-stale.parquet"), "wb") as f:
        f.write(b"not parquet")
    rerun = lake.refresh_tables(spark, root, workdir)
    assert not os.path.exists(os.path.join(partial, "part-00000-stale.parquet"))
    assert rerun["movies"] is None and rerun["series"] is None and rerun["movies_populares"] is not None
    counts = _counts(lake.table_counts(spark, workdir))
    assert counts == dict(compare.duck(root).execute(LAKE_REFRESH).fetchall())


def test_only_tables_of_a_stopped_run_are_read_to_count_them(spark, data_dir, workdir):
    root = f"{data_dir}/sf0.001"
    want = dict(compare.duck(root).execute(LAKE_REFRESH).fetchall())
    whole = lake.lake_refresh(spark, root, f"{workdir}/whole")
    assert whole.inputFiles() == [] and _counts(whole) == want
    lake.refresh_tables(spark, root, f"{workdir}/stopped", tables=["movies", "series"])
    resumed = lake.lake_refresh(spark, root, f"{workdir}/stopped")
    assert {f.split("/TRUSTED/")[1].split("/")[0] for f in resumed.inputFiles()} == {"movies", "series"}
    assert _counts(resumed) == want


def test_reload_day_replaces_only_that_day(spark, data_dir, workdir):
    root = f"{data_dir}/sf0.01"
    pages = read_landed(spark, root, "popular_pages")
    path = f"{workdir}/movies_populares"
    rows = trusted.trusted_feed(pages)
    write_dated(rows, path)
    before = {p: sorted(os.listdir(os.path.join(path, p))) for p in os.listdir(path) if p.startswith("ano_raw")}
    lake.reload_day(spark, pages, path)
    lake.reload_day(spark, pages, path)
    after = read_dated(spark, path).select(*rows.columns)
    assert compare.same_rows(compare.rows_of_spark(after), compare.rows_of_spark(rows))
    undated = [p for p in before if "__HIVE_DEFAULT_PARTITION__" in p]
    for p in undated:
        assert sorted(os.listdir(os.path.join(path, p))) == before[p]
    latest = rows.where(F.col("ano_raw").isNotNull()).agg(F.max(F.struct("ano_raw", "mes_raw", "dia_raw"))).first()[0]
    assert after.where((F.col("ano_raw") == latest[0]) & (F.col("mes_raw") == latest[1]) & (F.col("dia_raw") == latest[2])).count() > 0


def test_flagship_through_registered_tables(spark, data_dir, workdir):
    root = f"{data_dir}/sf0.001"
    lake.lake_refresh(spark, root, workdir)
    lake.define_films_view(spark)
    films = spark.table("refined.films")
    direct = jobs.films_view(spark, root)
    assert compare.same_rows(compare.rows_of_spark(films), compare.rows_of_spark(direct))
    assert compare.same_rows(compare.rows_of_spark(focus_genre_share(films)),
                             compare.rows_of_spark(jobs.focus_genre_share(spark, root)))


def test_refresh_with_greatest_runtime(spark, data_dir, workdir):
    root = f"{data_dir}/sf0.001"
    lake.refresh_tables(spark, root, workdir, runtime="max")
    written = compare.rows_of_spark(lake.read_table(spark, workdir, "fato_filme_popular"))
    assert compare.same_rows(written, compare.rows_of_spark(jobs.fact_popular_max_runtime(spark, root)))


def test_registered_columns_match_sql(spark, data_dir, workdir):
    root = f"{data_dir}/sf0.001"
    lake.lake_refresh(spark, root, workdir)
    got = compare.rows_of_spark(lake.registered_columns(spark))
    assert compare.same_rows(got, compare.rows_of_duck(compare.duck(root), CATALOG_REGISTER))


def _grown(spark, root, folder, pages):
    """A folder of landed tables whose popular feed is ``pages``."""
    for name in ("movie_credits", "series_credits", "now_playing_pages", "genre_lists"):
        read_landed(spark, root, name).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    pages.write.mode("overwrite").parquet(f"{folder}/popular_pages.parquet")


def test_refresh_takes_up_newly_landed_pages_and_an_empty_feed(spark, data_dir, workdir):
    root = f"{data_dir}/sf0.001"
    pages = read_landed(spark, root, "popular_pages")
    _grown(spark, root, f"{workdir}/in", pages.limit(0))
    assert _counts(lake.lake_refresh(spark, f"{workdir}/in", f"{workdir}/lake"))["movies_populares"] == 0
    assert spark.table("trusted.movies_populares").count() == 0
    pages.write.mode("overwrite").parquet(f"{workdir}/in/popular_pages.parquet")
    again = _counts(lake.lake_refresh(spark, f"{workdir}/in", f"{workdir}/lake"))
    assert again == dict(compare.duck(root).execute(LAKE_REFRESH).fetchall())


def test_stopped_refresh_leaves_registered_tables_alone(spark, data_dir, workdir):
    root = f"{data_dir}/sf0.001"
    before = _counts(lake.lake_refresh(spark, root, workdir))
    lake.refresh_tables(spark, root, workdir, tables=["movies"])  # a second run that gets no further
    assert spark.table("trusted.movies").count() == before["movies"]
    assert _counts(lake.table_counts(spark, workdir)) == before


def test_reloaded_day_without_rows_is_emptied(spark, data_dir, workdir):
    pages = read_landed(spark, f"{data_dir}/sf0.001", "popular_pages")
    path = f"{workdir}/movies_populares"
    rows = trusted.trusted_feed(pages)
    write_dated(rows, path)
    day = rows.where("ano_raw is not null").select("ano_raw", "mes_raw", "dia_raw").first()
    same = (F.col("ano_raw") == day[0]) & (F.col("mes_raw") == day[1]) & (F.col("dia_raw") == day[2])
    others = rows.count() - rows.where(same).count()
    assert lake.reload_day(spark, pages.limit(0), path, tuple(day)) == 0
    assert read_dated(spark, path).count() == others


def test_a_stopped_refresh_begins_anew_when_files_have_landed(spark, data_dir, workdir):
    inputs = {name: read_landed(spark, f"{data_dir}/sf0.001", name) for name in lake.INPUTS.values()}
    for name, rows in inputs.items():
        rows.write.parquet(f"{workdir}/landed/{name}.parquet")
    lake.refresh_tables(spark, f"{workdir}/landed", f"{workdir}/lake", tables=["movies", "series"])
    inputs["movie_credits"].write.mode("append").parquet(f"{workdir}/landed/movie_credits.parquet")
    resumed = lake.refresh_tables(spark, f"{workdir}/landed", f"{workdir}/lake")
    assert resumed == lake.refresh_tables(spark, f"{workdir}/landed", f"{workdir}/full")
    assert resumed["movies"] == 2 * trusted.trusted_movies(read_landed(spark, f"{data_dir}/sf0.001", "movie_credits")).count()


def test_registered_tables_move_to_a_new_run_without_being_dropped(spark, data_dir, workdir):
    created = lambda t: [r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {t}").collect() if r["col_name"] == "Created Time"]
    pages = read_landed(spark, f"{data_dir}/odd", "popular_pages")
    for name in lake.INPUTS.values():
        read_landed(spark, f"{data_dir}/odd", name).where(F.lit(name != "popular_pages")).write.parquet(f"{workdir}/landed/{name}.parquet")
    pages.where("page = 1").write.mode("append").parquet(f"{workdir}/landed/popular_pages.parquet")
    lake.lake_refresh(spark, f"{workdir}/landed", f"{workdir}/lake")
    before = {t: created(t) for t in ("trusted.movies", "trusted.movies_populares")}
    pages.where("page > 1").write.mode("append").parquet(f"{workdir}/landed/popular_pages.parquet")
    lake.lake_refresh(spark, f"{workdir}/landed", f"{workdir}/lake")
    assert {t: created(t) for t in before} == before
    expected = trusted.trusted_feed(pages.where("page IS NOT NULL"))
    assert spark.table("trusted.movies_populares").count() == expected.count()
    day = expected.where("dia_raw IS NOT NULL").first()
    one = F.expr(f"ano_raw = {day['ano_raw']} AND mes_raw = {day['mes_raw']} AND dia_raw = {day['dia_raw']}")
    assert spark.table("trusted.movies_populares").where(one).count() == expected.where(one).count() > 0
