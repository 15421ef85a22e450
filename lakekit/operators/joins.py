"""Joins with small lookups, broadcast only when their size is known to be small.

A lookup (the genre names, the set of known genre ids) is joined without a broadcast hint. Spark then
broadcasts it only when its estimated size is below ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
execution re-checks the decision with the size actually measured at run time (below
``spark.sql.adaptive.autoBroadcastJoinThreshold``). Beyond the bound the join stays a shuffle (sort-merge)
join, whose skewed partitions adaptive execution splits. No extra job is spent measuring the lookup, and a
lookup that grows past the bound can never be sent whole to every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def join_lookup(df: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "left") -> DataFrame:
    """Join a lookup to ``df`` (left by default: unknown keys keep their row with NULL lookup values).

    The lookup is broadcast by Spark's size checks when it is small, and shuffled otherwise.
    """
    return df.join(lookup, on, how)
