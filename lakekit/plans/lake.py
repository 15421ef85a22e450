"""The lake refresh: RAW to TRUSTED to REFINED, catalog registration and SQL access.

:func:`lake_refresh` is the entry point. It writes the five TRUSTED tables (three of them partitioned by
ingestion date), builds the three REFINED tables from what TRUSTED holds, registers all eight in the catalog
(databases ``trusted`` and ``refined``) and returns each table's row count.

Every refresh is a run with folders of its own, built from all that has landed by then; the catalog is pointed at
them once every table is written. A refresh that fails or stops therefore leaves the registered tables as they
were, and the same call takes it up again: tables that the stopped run had finished are kept, the others are
written again. If files have landed or changed in between, it begins anew, so that all tables hold the same data. Folders of earlier runs stay on disk, so that queries that still read them can end; delete them
when they are no longer needed. Loading one day again (:func:`reload_day`) replaces only that day's partition.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.plans import star, trusted
from lakekit.schemas import RAW_DATE_COLUMNS
from lakekit.sources.files import read_landed, scan_raw_zone
from lakekit.sources.fs import qualified, read_text, write_text
from lakekit.sources.sinks import write_dated, write_table

TRUSTED_TABLES = ["movies", "series", "movies_populares", "movies_cartaz", "movies_generos"]
REFINED_TABLES = ["dim_tempo", "dim_filme", "fato_filme_popular"]
DATED_TABLES = {"movies_populares", "movies_cartaz", "movies_generos"}

# The landed input that each TRUSTED table is built from.
INPUTS = {"movies": "movie_credits", "series": "series_credits", "movies_populares": "popular_pages",
          "movies_cartaz": "now_playing_pages", "movies_generos": "genre_lists"}


def _state_path(lake_root: str, name: str) -> str:
    return f"{lake_root.rstrip('/')}/_refresh/{name}.json"


def _load(lake_root: str, name: str) -> dict | None:
    text = read_text(_state_path(lake_root, name))
    return json.loads(text) if text else None


def _save(lake_root: str, name: str, state: dict) -> None:
    write_text(_state_path(lake_root, name), json.dumps(state))


def _landed_state(spark: SparkSession, input_root: str, source: str) -> str:
    """A digest of the names, sizes and times of all input files, without reading them."""
    base = input_root.rstrip("/")
    folders = [f"{base}/RAW"] if source == "raw" else [f"{base}/{name}.parquet" for name in INPUTS.values()]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folders)
    found = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{found[0]}:{found[1]}"


def _open_run(lake_root: str, inputs: str) -> str:
    """The unfinished run over the same input files, or a new one."""
    last = _load(lake_root, "last_run")
    if last and last["inputs"] == inputs and not last["finished"]:
        return last["run"]
    run = f"{int(time.time())}-{uuid.uuid4().hex[:8]}"
    _save(lake_root, "last_run", {"run": run, "inputs": inputs, "finished": False})
    return run


def table_path(lake_root: str, table: str, run: str | None = None) -> str:
    """Folder of a table in ``run``, by default in the last run begun."""
    zone = "TRUSTED" if table in TRUSTED_TABLES else "REFINED"
    return f"{lake_root.rstrip('/')}/{zone}/{table}/run-{run or _load(lake_root, 'last_run')['run']}"


def read_table(spark: SparkSession, lake_root: str, table: str, run: str | None = None) -> DataFrame:
    """A table of ``run``, by default of the last finished one, with the schema that it was written with."""
    lake_root = qualified(spark, lake_root)
    run = run or _load(lake_root, "finished")["run"]
    schema = T.StructType.fromJson(_load(lake_root, f"{run}/{table}")["schema"])
    return spark.read.schema(schema).parquet(table_path(lake_root, table, run))


def _quarantine_path(lake_root: str, table: str, run: str) -> str:
    return f"{lake_root.rstrip('/')}/QUARANTINE/{table}/run-{run}"


def read_quarantine(spark: SparkSession, lake_root: str, table: str, run: str | None = None) -> DataFrame:
    """What a refresh from RAW files kept out of a TRUSTED table: ``source_file``, ``reason`` and the ``line``.

    ``run`` defaults to the last finished one.
    """
    lake_root = qualified(spark, lake_root)
    path = _quarantine_path(lake_root, table, run or _load(lake_root, "finished")["run"])
    return spark.read.schema("source_file string, reason string, line string").parquet(path)


def _builders(spark: SparkSession, input_root: str, lake_root: str, runtime: str, source: str, run: str):
    """Table name to a function building its DataFrame; REFINED builders read the written TRUSTED tables."""
    def landed(table):
        if source == "raw":
            return scan_raw_zone(spark, input_root, INPUTS[table])[0]
        return read_landed(spark, input_root, INPUTS[table])

    def popular():
        return read_table(spark, lake_root, "movies_populares", run)

    def lookup():
        return trusted.genre_lookup(read_table(spark, lake_root, "movies_generos", run))

    return {
        "movies": lambda: trusted.trusted_movies(landed("movies")),
        "series": lambda: trusted.trusted_series(landed("series")),
        "movies_populares": lambda: trusted.trusted_feed(landed("movies_populares")),
        "movies_cartaz": lambda: trusted.trusted_feed(landed("movies_cartaz")),
        "movies_generos": lambda: trusted.trusted_genres(landed("movies_generos")),
        "dim_tempo": lambda: star.dim_time(popular()),
        "dim_filme": lambda: star.dim_movie(popular(), lookup()),
        "fato_filme_popular": lambda: star.fact_popular(
            popular(), star.title_runtimes(read_table(spark, lake_root, "movies", run)), runtime=runtime
        ),
    }


def refresh_tables(spark: SparkSession, input_root: str, lake_root: str, runtime: str = "all",
                   tables: list[str] | None = None, source: str = "tables") -> dict[str, int | None]:
    """Write the named tables (all eight by default) in dependency order; skip those that this run has finished.

    ``source`` says what ``input_root`` holds: ``tables`` (landed tables as ``{name}.parquet``) or ``raw``
    (the RAW zone files, whose bad lines and files go to the quarantine, see :func:`read_quarantine`). Returns the rows written per table, ``None`` for a table that a stopped run had
    finished. The run is finished when it has all eight.
    """
    lake_root = qualified(spark, lake_root)
    run = _open_run(lake_root, f"{source}|{input_root}|{runtime}|{_landed_state(spark, input_root, source)}")
    builders = _builders(spark, input_root, lake_root, runtime, source, run)
    written: dict[str, int | None] = {}
    for table in TRUSTED_TABLES + REFINED_TABLES:
        if tables is not None and table not in tables:
            continue
        written[table] = None
        if _load(lake_root, f"{run}/{table}") is None:
            df = builders[table]()
            path = table_path(lake_root, table, run)
            written[table] = write_dated(df, path, whole=True) if table in DATED_TABLES else write_table(df, path)
            if source == "raw" and table in INPUTS:
                write_table(scan_raw_zone(spark, input_root, INPUTS[table])[1], _quarantine_path(lake_root, table, run))
            _save(lake_root, f"{run}/{table}", {"schema": df.schema.jsonValue()})
    if all(_load(lake_root, f"{run}/{t}") for t in TRUSTED_TABLES + REFINED_TABLES):
        state = {**_load(lake_root, "last_run"), "finished": True}
        _save(lake_root, "last_run", state)
        _save(lake_root, "finished", state)
    return written


_PARTITIONS_IN_CATALOG = "spark.sql.hive.manageFilesourcePartitions"


def register_tables(spark: SparkSession, lake_root: str) -> None:
    """Point databases ``trusted`` and ``refined`` at the tables of the last finished run.

    A table that is already registered only changes its location, so that no query finds it missing. Days are found in
    the table's folder and not listed in the catalog, which would still name those of the run before.
    """
    lake_root = qualified(spark, lake_root)
    run = _load(lake_root, "finished")["run"]
    before = spark.conf.get(_PARTITIONS_IN_CATALOG)
    spark.conf.set(_PARTITIONS_IN_CATALOG, "false")
    try:
        for db, names in (("trusted", TRUSTED_TABLES), ("refined", REFINED_TABLES)):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{lake_root.rstrip('/')}/_catalog/{db}'")
            for t in names:
                _register(spark, f"{db}.{t}", read_table(spark, lake_root, t, run).schema, table_path(lake_root, t, run))
    finally:
        spark.conf.set(_PARTITIONS_IN_CATALOG, before)


def _register(spark: SparkSession, table: str, schema: T.StructType, path: str) -> None:
    columns = [(f.name, f.dataType.simpleString()) for f in schema]
    if spark.catalog.tableExists(table):
        if sorted((c.name, c.dataType) for c in spark.catalog.listColumns(table)) == sorted(columns):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            return
        spark.sql(f"DROP TABLE {table}")  # its columns have changed
    days = f"PARTITIONED BY ({', '.join(RAW_DATE_COLUMNS)})" if table.split(".")[1] in DATED_TABLES else ""
    spark.sql(f"CREATE TABLE {table} ({', '.join(f'`{n}` {t}' for n, t in columns)}) USING parquet {days} LOCATION '{path}'")


def table_counts(spark: SparkSession, lake_root: str, written: dict[str, int | None] | None = None) -> DataFrame:
    """Rows each of the eight tables holds, read back from the lake.

    ``written`` is what :func:`refresh_tables` has just returned; tables that it counted are not read again.
    """
    counted = [(t, n) for t, n in (written or {}).items() if n is not None]
    parts = [
        read_table(spark, lake_root, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in TRUSTED_TABLES + REFINED_TABLES if t not in dict(counted)
    ]
    if counted:
        parts.append(spark.createDataFrame(counted, "table_name string, rows bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lake_refresh(spark: SparkSession, input_root: str, lake_root: str, runtime: str = "all",
                 source: str = "tables") -> DataFrame:
    """Run the whole refresh, register every table, and return ``(table_name, rows)`` for the eight tables.

    ``runtime`` is ``all`` (a fact row per distinct runtime) or ``max`` (the greatest runtime per reading);
    ``source`` is ``tables`` or ``raw`` (see :func:`refresh_tables`).
    """
    written = refresh_tables(spark, input_root, lake_root, runtime, source=source)
    register_tables(spark, lake_root)
    return table_counts(spark, lake_root, written)


def reload_day(spark: SparkSession, pages: DataFrame, table_path_: str, day: tuple[int, int, int] | None = None) -> int:
    """Load one ingestion day of feed pages again into a dated TRUSTED table; only that partition is replaced.

    ``day`` defaults to the latest dated day in the page paths. Returns the rows written.
    """
    rows = trusted.trusted_feed(pages)
    if day is None:
        latest = rows.where(F.col("ano_raw").isNotNull()).agg(
            F.max(F.struct("ano_raw", "mes_raw", "dia_raw")).alias("d")
        ).first()["d"]
        if latest is None:
            return 0
        day = (latest["ano_raw"], latest["mes_raw"], latest["dia_raw"])
    y, m, d = day
    one_day = rows.where((F.col("ano_raw") == y) & (F.col("mes_raw") == m) & (F.col("dia_raw") == d))
    if not one_day.isEmpty():
        return write_dated(one_day, table_path_)  # staged beside the day's folder, which it replaces at the end
    # Written to the partition's own folder, so that a day without rows any more ends up empty.
    return write_table(one_day.drop(*RAW_DATE_COLUMNS), f"{table_path_}/ano_raw={y}/mes_raw={m}/dia_raw={d}")


# SQL definition of the films view over the registered REFINED tables (one row per film in the fact).
FILMS_VIEW_SQL = """
CREATE OR REPLACE VIEW refined.films AS
WITH movie AS (
  SELECT id_filme AS id, max(struct(popularidade, titulo_filme)) AS best,
         array_sort(collect_set(genero)) AS genres
  FROM refined.dim_filme GROUP BY id_filme),
reading AS (
  SELECT id_filme AS id, max(struct(contagem_votos, media_votos)) AS r, max(duracao_minutos) AS runtime
  FROM refined.fato_filme_popular GROUP BY id_filme),
period AS (
  SELECT id_data AS id, max(struct(ano_lancamento, mes_lancamento)) AS p
  FROM refined.dim_tempo GROUP BY id_data)
SELECT CAST(reading.id AS INT) AS id, best.titulo_filme AS title,
       coalesce(genres, CAST(array() AS ARRAY<STRING>)) AS genres, best.popularidade AS popularity,
       r.contagem_votos AS votes, r.media_votos AS rating, runtime,
       p.ano_lancamento AS year, p.mes_lancamento AS month
FROM reading LEFT JOIN movie ON reading.id = movie.id LEFT JOIN period ON reading.id = period.id
"""

# The flagship question in SQL: focus genres against the rest among the most popular films.
FOCUS_GENRE_SHARE_SQL = """
WITH pop AS (
  SELECT votes, rating, exists(genres, g -> g IN ('Drama', 'Romance')) AS focus
  FROM refined.films ORDER BY popularity DESC NULLS LAST, id ASC LIMIT 100),
t AS (
  SELECT count(*) AS population, coalesce(sum(votes), 0) AS all_votes,
         count_if(focus) AS focus_films, count_if(NOT focus) AS other_films,
         coalesce(sum(CASE WHEN focus THEN votes END), 0) AS focus_votes,
         coalesce(sum(CASE WHEN NOT focus THEN votes END), 0) AS other_votes,
         avg(CASE WHEN focus THEN rating END) AS focus_rating,
         avg(CASE WHEN NOT focus THEN rating END) AS other_rating
  FROM pop),
g AS (
  SELECT population, all_votes, inline(array(
    struct('focus' AS group_name, focus_films AS films, CAST(focus_votes AS BIGINT) AS votes, focus_rating AS mean_rating),
    struct('other' AS group_name, other_films AS films, CAST(other_votes AS BIGINT) AS votes, other_rating AS mean_rating)))
  FROM t)
SELECT group_name, films, try_divide(CAST(films AS DOUBLE), population) AS film_share, votes,
       CASE WHEN all_votes <> 0 THEN votes / all_votes END AS vote_share, mean_rating
FROM g
"""


def define_films_view(spark: SparkSession) -> None:
    """Create or replace the ``refined.films`` view over the registered tables."""
    spark.sql(FILMS_VIEW_SQL)


def focus_genre_share_sql(spark: SparkSession) -> DataFrame:
    """The flagship genre-share question asked in SQL by table name."""
    return spark.sql(FOCUS_GENRE_SHARE_SQL)


def registered_columns(spark: SparkSession) -> DataFrame:
    """One row per column of every registered lake table: database, table, column, type, partition flag.

    Catalog metadata is small (eight tables), so it is listed on the driver.
    """
    rows = []
    for db, names in (("trusted", TRUSTED_TABLES), ("refined", REFINED_TABLES)):
        for t in names:
            for c in spark.catalog.listColumns(f"{db}.{t}"):
                rows.append((db, t, c.name, c.dataType, bool(c.isPartition)))
    return spark.createDataFrame(
        rows, "database string, table_name string, column_name string, data_type string, is_partition boolean"
    )
