"""Tables that hold the current rows of each key and take in batches without being written anew.

Rows lie in buckets by a hash of their key. A merge reads and rewrites only the buckets that its rows fall into, each
time in new folders; a small state file, replaced at the end, names the folder of every bucket. Readers therefore
never see part of a merge, a query that began before one can finish, and a merge that is repeated after a crash just
writes its buckets again. Folders that no bucket uses any more stay; delete them when nothing reads them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.functions.typing import utc_day
from lakekit.sources.fs import qualified, read_text, write_text
from lakekit.sources.sinks import stored

Combine = Callable[[DataFrame, DataFrame], DataFrame]


class KeyedTable:
    """A table at ``path`` with columns ``schema``, bucketed by ``keys``; the number of buckets is fixed at its first merge."""

    def __init__(self, spark: SparkSession, path: str, schema: str | T.StructType, keys: list[str], buckets: int = 16):
        self.spark, self.path, self.keys = spark, qualified(spark, path).rstrip("/"), keys
        self.schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        self._new = {"buckets": buckets, "runs": {}}

    def _state(self) -> dict:
        return json.loads(read_text(f"{self.path}/_state.json") or "null") or self._new

    def _read(self, runs: dict[str, str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(T.StructType([*self.schema, T.StructField("run", T.StringType()), T.StructField("bucket", T.IntegerType())]))
        folders = [f"{self.path}/run={run}/bucket={bucket}" for bucket, run in runs.items()]
        return reader.option("basePath", self.path).parquet(*folders).select(*self.schema.names)

    @property
    def buckets(self) -> int:
        return self._state()["buckets"]

    def read(self) -> DataFrame:
        return self._read(self._state()["runs"])

    def merge(self, batch: DataFrame, combine: Combine) -> list[int]:
        """Replace the touched buckets by ``combine(their rows, batch)``; returns their numbers.

        ``batch`` is read twice. ``combine`` must keep every row in the bucket of its key.
        """
        state = self._state()
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(state["buckets"])).cast("int")
        touched = sorted(batch.select(F.collect_set(bucket)).head()[0])  # at most as many numbers as there are buckets
        if not touched:
            return []
        run = uuid.uuid4().hex[:12]
        rows = combine(self._read({b: r for b, r in state["runs"].items() if int(b) in touched}), batch).select(*self.schema.names)
        rows.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/run={run}")
        write_text(f"{self.path}/_state.json", json.dumps({**state, "runs": {**state["runs"], **{str(b): run for b in touched}}}))
        return touched

    def merge_days(self, rows: DataFrame, at: str, combine: Combine) -> None:
        """Merge ``rows`` one UTC day of ``at`` after the other."""
        rows = stored(rows.withColumn("_day", utc_day(at)).repartitionByRange("_day"), "days")
        for (day,) in rows.select("_day").distinct().orderBy("_day").collect():
            self.merge(rows.where(F.col("_day") == F.lit(day)).drop("_day"), combine)


def newest(keys: list[str]) -> Combine:
    """Combines by replacing the rows of every key that the batch has."""
    return lambda old, batch: old.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
