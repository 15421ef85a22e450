"""Readers for the RAW zone and the landed tables.

Landed files come in three shapes: pipe-delimited CSV exports with a header, one JSON document per fetched
API page, and tables that already hold the landed rows (Parquet). Every reader declares its schema, so no
inference pass is spent, and every row keeps the path of the file it came from.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit import schemas
from lakekit.sources.responses import scan_page_files


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def csv_scan(spark: SparkSession, path: str, columns: list[str], sep: str = "|", recursive: bool = False) -> DataFrame:
    """Read delimited text with a header as string columns, adding ``source_file``.

    No null marker is set, so ``\\N`` stays text until typing. ``enforceSchema=False`` checks the header
    against ``columns``: a file split on the wrong delimiter fails loudly instead of loading one wide column.
    Doubled quotes inside quoted fields are unescaped. ``recursive`` reads every file under dated sub-folders.
    """
    return (
        spark.read.schema(schemas.csv_text_schema(columns))
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", False)
        .option("recursiveFileLookup", recursive)
        .csv(path)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )


def csv_scan_inferred(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Read delimited text inferring column types, as a draft exploration would; costs an extra pass."""
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )


def json_pages_scan(spark: SparkSession, path: str, prefix: str | None = None, schema=schemas.PAGE) -> DataFrame:
    """Read landed page files (one multi-line JSON document each) with a declared schema.

    ``prefix`` selects one resource in a shared dated folder, e.g. ``filmes_populares``. Adds ``source_file``
    and ``fetched_at`` (the file's landing time) from the file metadata.
    """
    reader = (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .option("mode", "PERMISSIVE")
    )
    if prefix:
        reader = reader.option("pathGlobFilter", f"{prefix}*.json")
    return reader.json(path).withColumns({
        "source_file": F.col("_metadata.file_path"),
        "fetched_at": F.col("_metadata.file_modification_time"),
    })


def json_scan_inferred(spark: SparkSession, path: str, prefix: str | None = None) -> DataFrame:
    """Read multi-line JSON documents inferring their nested schema, as a draft read would.

    Inferring it while reading would put small files by the thousand into one task; as texts they are spread out.
    """
    files = {"recursiveFileLookup": True, **({"pathGlobFilter": f"{prefix}*.json"} if prefix else {})}
    texts = spark.read.options(**files).text(path, wholetext=True)
    schema = spark.read.json(texts.rdd.map(itemgetter(0))).schema
    reader = spark.read.options(multiLine=True, **files)
    return (reader.schema(schema) if schema.fields else reader).json(path)


def csv_scan_checked(spark: SparkSession, path: str, columns: list[str], sep: str = "|") -> tuple[DataFrame, DataFrame]:
    """Read all delimited files under ``path``, setting bad ones aside: ``(records, rejected)``.

    A file must hold the header line ``columns`` under this delimiter, else all of its lines are rejected with
    reason ``header``; in other files a line with too few or too many fields is rejected with reason ``fields``.
    ``records`` is shaped as by :func:`csv_scan`; ``rejected`` has ``source_file``, ``reason`` and ``line``.
    Finding the header lines reads the files once more.
    """
    schema = schemas.csv_text_schema([*columns, "_bad_line"])
    lines = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_bad_line")
        .option("recursiveFileLookup", True)
        .csv(path)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )
    is_header = reduce(and_, [F.col(c).eqNullSafe(c) for c in columns])
    titled = lines.where(is_header).select("source_file").distinct().withColumn("_titled", F.lit(True))
    reason = F.when(F.col("_titled").isNull(), "header").when(F.col("_bad_line").isNotNull(), "fields")
    judged = lines.where(~is_header).join(titled, "source_file", "left").withColumn("reason", reason)
    whole_line = F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("")) for c in columns])
    return (
        judged.where(F.col("reason").isNull()).select(*columns, "source_file"),
        judged.where(F.col("reason").isNotNull()).select(
            "source_file", "reason", F.coalesce("_bad_line", whole_line).alias("line")),
    )


def scan_raw_zone(spark: SparkSession, raw_root: str, name: str) -> tuple[DataFrame, DataFrame]:
    """One landed input read from the RAW zone files under ``raw_root``, and what had to be rejected.

    ``raw_root`` is the folder holding ``RAW/``; ``name`` is a landed table name: credit CSVs come from ``RAW/Local/CSV/{Movies,Series}/Y/M/D/``, feed
    pages and genre documents from ``RAW/TMDB/JSON/Y/M/D/`` by file prefix. Rows carry ``source_file`` and,
    for JSON documents, ``fetched_at`` (the file's landing time).

    The second table has ``source_file``, ``reason`` and ``line``: lines of CSV files (see
    :func:`csv_scan_checked`) and whole JSON files that are ``empty`` or ``malformed``, their ``line`` being null.
    """
    base = raw_root.rstrip("/")
    if name == "movie_credits":
        return csv_scan_checked(spark, f"{base}/RAW/Local/CSV/Movies", schemas.MOVIE_CSV_COLUMNS)
    if name == "series_credits":
        return csv_scan_checked(spark, f"{base}/RAW/Local/CSV/Series", schemas.SERIES_CSV_COLUMNS)
    prefixes = {"popular_pages": "filmes_populares", "now_playing_pages": "filmes_em_cartaz",
                "genre_lists": "lista_de_generos"}
    schema = schemas.GENRE_DOC if name == "genre_lists" else schemas.PAGE
    pages, rejected = scan_page_files(spark, f"{base}/RAW/TMDB/JSON", prefixes[name], schema)
    return pages, rejected.withColumn("line", F.lit(None).cast("string"))
