"""Neighbours within a key from slices equal lag/lead over a per-key window, hot key included."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakekit.operators.sequence import with_neighbors


def test_neighbors_match_window(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        key = 1 if rng.random() < 0.6 else rng.choice([2, 3, None])  # one hot key holding most rows
        rows.append((key, i, rng.choice([None, 1, 2])))
    rows.append((4, 0, 9))
    df = spark.createDataFrame(rows, "k int, t int, v int")
    got = with_neighbors(df, ["k"], ["t"], F.floor(F.col("t") / 400), ["v"])
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", "v", F.lag(F.struct("k", "t", "v")).over(w).alias("prev"),
                     F.lead(F.struct("k", "t", "v")).over(w).alias("next"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_single_row_and_empty(spark):
    one = spark.createDataFrame([(1, 5, 7)], "k int, t int, v int")
    r = with_neighbors(one, ["k"], ["t"], F.col("t"), ["v"]).first()
    assert r.prev is None and r.next is None
    empty = spark.createDataFrame([], "k int, t int, v int")
    assert with_neighbors(empty, ["k"], ["t"], F.col("t"), ["v"]).count() == 0
