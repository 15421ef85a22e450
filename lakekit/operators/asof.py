"""Join rows with the version that was in force at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.functions.typing import utc_day
from lakekit.operators.sequence import with_neighbors


def join_as_of(rows: DataFrame, versions: DataFrame, at: str, since: str) -> DataFrame:
    """``rows`` with ``version``: the latest row of ``versions`` (a struct) whose ``since`` is not after ``at``.

    Rows before the first version, or without a time, have a null version. ``since`` must differ between versions.
    Each version is listed under every day on which it was in force, so the join is on equal days: a row meets
    only the versions of its own day, not all earlier ones.
    """
    last = F.timestamp_micros(F.lit(rows.agg(F.max(F.unix_micros(at))).first()[0]).cast("long"))
    known = versions.where(F.col(since) <= last)
    periods = with_neighbors(known.select(F.col(since).alias("_since"), F.struct(*versions.columns).alias("version")), [], ["_since"],
                             F.date_trunc("month", "_since"), ["version"])
    periods = periods.select("_since", "version", F.col("next._since").alias("_until"))
    days = F.sequence(utc_day("_since"), utc_day(F.coalesce("_until", last)))
    daily = periods.withColumn("_on", F.explode(days))
    in_force = (utc_day(at) == F.col("_on")) & (F.col(at) >= F.col("_since")) & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    return rows.join(daily, in_force, "left").select(*[rows[c] for c in rows.columns], "version")
