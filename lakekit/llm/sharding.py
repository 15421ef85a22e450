"""Shards of nearly equal size by histogram sort.

Documents are ordered by a key that leads with a hash of the text, so copies of a text lie side by side and
share a shard unless they are too many for one. The shard boundaries come from exact byte counts below
candidate keys (:mod:`lakekit.llm.histogram`); documents move only once, when their shard is known.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakekit.llm.histogram import split_points
from lakekit.sources.sinks import shared_dir

_TEXT_STEP = 1 << 32


def assign_shards(docs: DataFrame, shards: int = 40, row_bytes: int = 16, tolerance: float = 0.005,
                  slice_rows: int = 20_000) -> DataFrame:
    """Shard and place of every document: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` is the number of UTF-8 bytes (none for a null text) plus ``row_bytes``. The sizes below each shard
    boundary are within ``tolerance`` of a shard's share, or as near as whole documents allow. ``slot`` numbers
    the documents of a shard from 0 without gaps. An empty table gives no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    text = F.coalesce(F.col("text"), F.lit(""))
    high = F.shiftleft(F.shiftright(F.xxhash64(text), 32), 32)
    low = F.xxhash64(F.lit(1), "doc_id").bitwiseAND(F.lit(_TEXT_STEP - 1))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + row_bytes).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), high.bitwiseOR(low).alias("key"),
    ).checkpoint()
    total, count = rows.agg(F.sum("size"), F.count(F.lit(1))).first()
    if not count:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    share = total / shards
    points = split_points(rows.select("key", F.col("size").alias("weight")), [share * k for k in range(1, shards)],
                          tolerance * share, -(1 << 63), (1 << 63) - 1, coarse=_TEXT_STEP)
    edges = pd.Index(points, dtype="int64")

    @F.pandas_udf("int")
    def shard(key: pd.Series) -> pd.Series:
        return pd.Series(edges.searchsorted(key, side="right")).astype("int32")

    # Slots are numbered in slices of a shard, then shifted by the rows of its earlier slices.
    slices = max(1, -(-count // (shards * slice_rows)))
    placed = rows.withColumn("shard", shard("key")).withColumn("_slice", F.pmod(F.xxhash64(F.lit(2), "doc_id"), F.lit(slices)))
    counts = placed.groupBy("shard", "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_earlier", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    within = F.row_number().over(Window.partitionBy("shard", "_slice").orderBy("key", "doc_id")) - 1
    return placed.withColumn("_within", within).join(counts, ["shard", "_slice"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_earlier") + F.col("_within")).alias("slot"))
