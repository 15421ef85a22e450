"""Build the movie and feed tables and the star schema from raw lines and logged responses, as they arrive.

Responses land as dated files first and are read back from there. What cannot be used is set aside in quarantine
tables with its file and reason, and never stops the rest: bad CSV lines, and files that are not one complete JSON
object. Requests that the API refused are listed with their page and HTTP status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit import schemas
from lakekit.plans import star, trusted
from lakekit.sources import csv_lines, landing
from lakekit.sources.fs import filesystem, qualified
from lakekit.sources.responses import scan_page_files
from lakekit.sources.sinks import read_dated, write_dated, write_table

# The TRUSTED table that each API resource feeds.
FEEDS = {"movies_populares": "filmes_populares", "movies_cartaz": "filmes_em_cartaz", "movies_generos": "lista_de_generos"}


def refresh_from_raw_files(lines: DataFrame, responses: DataFrame, lake_root: str) -> DataFrame:
    """Write four TRUSTED, three REFINED and three quarantine tables under ``lake_root``; rows per table.

    ``lines`` are raw lines of movie CSV files, ``responses`` the log of the paged API. The result has
    ``table_name`` and ``rows`` for the seven tables, ``rejected_lines`` and ``rejected_files``. Refused requests
    are in ``QUARANTINE/refused_requests``. A response that cannot be written to its file fails the job, as its
    page would be missing without notice.
    """
    spark = lines.sparkSession
    lake = qualified(spark, lake_root).rstrip("/")
    manifest = landing.land_feed_pages(responses, lake)
    lost = manifest.where(F.col("status") == "failed").first()
    if lost is not None:
        raise OSError(f"{lost.target} could not be written: {lost.error}")
    write_table(landing.failed_requests(responses), f"{lake}/QUARANTINE/refused_requests")
    store, base = filesystem(lake)
    store.create_dir(f"{base}/RAW/TMDB/JSON", recursive=True)  # there may be no page at all

    rows = {"movies": write_table(trusted.trusted_movies(csv_lines.parse_credit_lines(lines)), f"{lake}/TRUSTED/movies")}
    for table, resource in FEEDS.items():
        genres = table == "movies_generos"
        pages, _ = scan_page_files(
            spark, f"{lake}/RAW/TMDB/JSON", f"{resource}_", schemas.GENRE_DOC if genres else schemas.PAGE)
        df = trusted.trusted_genres(pages) if genres else trusted.trusted_feed(pages)
        rows[table] = write_dated(df, f"{lake}/TRUSTED/{table}", whole=True)
    rows["rejected_lines"] = write_table(csv_lines.reject_credit_lines(lines), f"{lake}/QUARANTINE/lines")
    rows["rejected_files"] = write_table(scan_page_files(spark, f"{lake}/RAW/TMDB/JSON")[1], f"{lake}/QUARANTINE/files")

    def written(table: str, columns: str) -> DataFrame:
        # A dated table without rows has no file to take its schema from.
        path = f"{lake}/TRUSTED/{table}"
        return read_dated(spark, path) if rows[table] else spark.createDataFrame([], columns)

    popular = written("movies_populares", "id int, title string, popularity double, release_date date, "
                                          "vote_average double, vote_count int, genre_id int")
    lookup = trusted.genre_lookup(written("movies_generos", "genre_id int, genre_name string"))
    runtimes = star.title_runtimes(spark.read.parquet(f"{lake}/TRUSTED/movies"))
    for table, df in {"dim_tempo": star.dim_time(popular), "dim_filme": star.dim_movie(popular, lookup),
                      "fato_filme_popular": star.fact_popular(popular, runtimes)}.items():
        rows[table] = write_table(df, f"{lake}/REFINED/{table}")
    return spark.createDataFrame(list(rows.items()), "table_name string, rows bigint")
