"""Parquet sinks of the lake and the shared work folder.

Unpartitioned tables are replaced whole. Dated tables are partitioned by ``ano_raw``, ``mes_raw`` and
``dia_raw`` with dynamic partition overwrite, so loading a day again replaces only that day. Row counts are
taken with ``observe`` while the write runs, instead of reading the table a second time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakekit.schemas import RAW_DATE_COLUMNS


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data, named by ``spark.checkpoint.dir``.

    The setting is read from the session; jobs never fall back to a machine-local folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/lakekit-{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts its lineage, as a checkpoint does, but computes it only once.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _observed_write(df: DataFrame, write) -> int:
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write an unpartitioned Parquet table and return the number of rows written."""
    return _observed_write(df, lambda d: d.write.mode(mode).parquet(path))


def write_dated(df: DataFrame, path: str, mode: str = "overwrite", whole: bool = False) -> int:
    """Write a table partitioned by ingestion date.

    Overwrite replaces only the partitions present in ``df`` (loading a day again replaces that day), unless
    ``whole`` is set, which replaces the whole table, leftovers of an interrupted write included.

    Rows are rebalanced by their date (AQE splits a large day into several tasks) so that many small page
    files do not each become a tiny output file.
    """
    replaced = "static" if whole else "dynamic"
    return _observed_write(
        df.hint("rebalance", *RAW_DATE_COLUMNS),
        lambda d: d.write.mode(mode).option("partitionOverwriteMode", replaced).partitionBy(*RAW_DATE_COLUMNS).parquet(path),
    )


def read_dated(spark: SparkSession, path: str) -> DataFrame:
    """Read a dated table back with its partition columns typed as int (NULL for the undated partition)."""
    return spark.read.option("basePath", path).parquet(path).withColumns(
        {c: F.col(c).cast("int") for c in RAW_DATE_COLUMNS}
    )
