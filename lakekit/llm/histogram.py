"""Exact split points of a weighted key range, found from counts alone.

Every pass counts, in each partition, the exact weight below a set of candidate keys and adds the counts up.
The candidates around each wanted weight then close in on it, a few dozen times narrower with every pass, and
no row moves until the split points are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PROBES = 32


def weight_below(rows: DataFrame, probes: list[int]) -> list[int]:
    """Sum of ``weight`` over the rows whose ``key`` (long) is below each of the ascending ``probes``."""
    edges = np.array(probes, dtype=np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(edges) + 1, dtype=np.int64)
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            np.add.at(sums, np.searchsorted(edges, keys, side="right"), batch.column("weight").to_numpy(zero_copy_only=False))
        full = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(sums[full])], names=["slot", "weight"])

    slots = rows.select("key", "weight").mapInArrow(count, "slot int, weight long")
    sums = np.zeros(len(edges) + 1, dtype=np.int64)
    for slot, weight in slots.groupBy("slot").agg(F.sum("weight")).collect():  # one row per probe at most
        sums[slot] = weight
    return np.cumsum(sums)[:-1].tolist()


def split_points(rows: DataFrame, goals: list[float], tolerance: float, least: int, most: int,
                 coarse: int = 1) -> list[int]:
    """For each goal a key such that the weight below it is within ``tolerance`` of the goal.

    ``rows`` has ``key`` in [``least``, ``most``) and ``weight``, both long and not null. Where the weight at a
    single key leaps over a goal, the point is whichever side of that key is nearer to the goal. Candidates are
    multiples of ``coarse`` first, so that finer ones are chosen only where the tolerance asks for them.
    """
    low, high = [(0, least)] * len(goals), [(None, most)] * len(goals)  # (weight below, key) on either side
    found: list[int | None] = [None] * len(goals)
    while None in found:
        wanted = {i: _probes(low[i][1], high[i][1], coarse) for i, point in enumerate(found) if point is None}
        ordered = sorted({p for probes in wanted.values() for p in probes})
        below = dict(zip(ordered, weight_below(rows, ordered)))
        for i, probes in wanted.items():
            sides = [low[i], *((below[p], p) for p in probes)]
            if high[i][0] is not None:
                sides.append(high[i])
            nearest = min(sides, key=lambda side: abs(side[0] - goals[i]))
            low[i] = max(side for side in sides if side[0] <= goals[i])
            high[i] = min((side for side in sides if side[0] > goals[i]), default=high[i])
            if abs(nearest[0] - goals[i]) <= tolerance or high[i][1] - low[i][1] <= 1:
                found[i] = nearest[1]
    return [p for p in found if p is not None]


def _probes(low: int, high: int, coarse: int) -> list[int]:
    """Evenly spaced keys above ``low``, up to ``high``; multiples of ``coarse`` while the range allows."""
    step = max(1, -(-(high - low) // _PROBES))
    keys = range(low + step, high + 1, step)
    rounded = sorted({key // coarse * coarse for key in keys} - {low})
    return [k for k in rounded if k > low] if step > coarse else list(keys) or [high]
