"""Previous and next rows within a key, without putting a whole key in one task.

``lag``/``lead`` over ``Window.partitionBy(key)`` sends every row of a key to one task, so one hot key (a
film read on every page of every day) becomes one huge task. :func:`with_neighbors` instead cuts each key into
consecutive slices that the data itself defines, such as the months of a date. Neighbours are found inside each
slice; rows at its edges take theirs from the adjacent slice with any rows, read from a table with one row per key
and slice. As a row's slice depends on nothing but the row, every evaluation agrees. Where no key has many rows, a
plain window is cheaper: leave the slices out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbors(df: DataFrame, keys: list[str], order: list[str], slices: Column | None = None,
                   values: list[str] | None = None) -> DataFrame:
    """Add ``prev`` and ``next``: structs of the ``order`` and ``values`` columns of the row just before and
    after each row in ``order`` within the same ``keys``, NULL at the ends.

    ``keys + order`` must order the rows totally (no two rows equal on all of them), unless equal rows may stand for
    each other; NULLs sort first. ``slices`` must not fall as ``order`` rises; without it, each key goes to one task.
    """
    row = F.struct(*keys, *order, *(values or []))
    if slices is None:
        whole = Window.partitionBy(*keys).orderBy(*order)
        return df.select(*df.columns, F.lag(row).over(whole).alias("prev"), F.lead(row).over(whole).alias("next"))
    sliced = df.withColumns({"_slice": slices, "_row": row})
    inside = Window.partitionBy(*keys, "_slice").orderBy(*order)
    local = sliced.withColumns({"_prev": F.lag("_row").over(inside), "_next": F.lead("_row").over(inside)})
    across = Window.partitionBy(*keys).orderBy("_slice")
    edges = sliced.groupBy(*keys, "_slice").agg(F.min("_row").alias("_first"), F.max("_row").alias("_last")).select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_slice").alias("_at"),
        F.lag("_last").over(across).alias("_slice_prev"), F.lead("_first").over(across).alias("_slice_next"))
    same = F.col("_slice").eqNullSafe(F.col("_at"))
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return local.join(edges, same).select(
        *df.columns, F.coalesce("_prev", "_slice_prev").alias("prev"), F.coalesce("_next", "_slice_next").alias("next"))
