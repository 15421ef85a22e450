"""Vectorised work on batches of texts, for operators that run in Arrow batches inside Spark tasks.

Texts are handled as one array of UTF-8 bytes with the offset of each document, so that words are found and
hashed with array operations instead of a Python loop. A word is a run of bytes other than the ASCII white
space (space, tab to carriage return).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text bytes handled at once; bounds a task's memory, apart from single documents that are longer.
SLICE_BYTES = 1 << 18
_KEPT_BITS = 19  # powers kept for texts of up to 2 ** 19 bytes, 8 MB in all

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if fold_case:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}


@lru_cache(maxsize=1)
def _kept_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << _KEPT_BITS)


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of the hash base and of its inverse."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        p = np.full(count, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


class Words(NamedTuple):
    """Byte range and document number of every word of a batch, and the first word of each document."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray


class Texts:
    """The texts of an Arrow string array as bytes: document ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, column: pa.Array):
        column = column.fill_null("").cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        data = column.buffers()[2]
        self.data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def _begins(self) -> np.ndarray:
        """Marks bytes at which a document begins; one longer than the data."""
        begins = np.zeros(len(self.data) + 1, dtype=bool)
        begins[self.offsets] = True
        return begins

    def spans(self, inside: np.ndarray) -> Words:
        """Maximal runs of marked bytes, none of them crossing documents."""
        begins = self._begins()
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        start = np.flatnonzero(inside & (~before | begins[:-1]))
        end = np.flatnonzero(inside & (~after | begins[1:])) + 1
        first = np.searchsorted(start, self.offsets)
        doc = np.repeat(np.arange(len(self)), np.diff(first))
        return Words(start, end, doc, first)

    def words(self) -> Words:
        return self.spans(~_SPACE[self.data])

    def _codes(self, fold_case: bool) -> np.ndarray:
        return _CODES[fold_case][self.data]

    def hashes(self, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each byte range; ``fold_case`` reads A-Z as a-z."""
        needed = len(self.data) + 1
        forward, backward = _kept_powers() if needed <= 1 << _KEPT_BITS else _powers(needed)
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(self._codes(fold_case) * forward[: len(self.data)], out=total[1:])
        return mix((total[end] - total[start]) * backward[start] + (end - start).astype(np.uint64))

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes of each document."""
        total = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
        return np.diff(total[self.offsets])


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a document, and the first shingle of each document.

    A document with fewer words, but at least one, has its whole sequence as its only shingle.
    """
    n_words = np.diff(first)
    counts = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    begin = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], counts)
    until = np.repeat(first[1:], counts)
    out = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate((hashes, np.zeros(width, dtype=np.uint64)))
    for k in range(width):
        word = np.where(at + k < until, padded[at + k], np.uint64(0))
        out = out * np.uint64(0xD6E8FEB86659FD93) + word
    return mix(out), begin


def slices(batch: pa.RecordBatch, text: str = "text", slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with up to ``slice_bytes`` of text and 65,535 rows, one row at least."""
    ends = Texts(batch.column(text)).offsets[1:]
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        upto = min(max(at + 1, int(np.searchsorted(ends, before + slice_bytes, side="right"))), at + 65_535)
        yield batch.slice(at, upto - at)
        at = upto


def per_batch(function: Callable[[pa.RecordBatch], dict[str, object]], schema: pa.Schema
              ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that calls ``function`` on :func:`slices` and gathers the columns it returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                columns = function(part)
                arrays = [columns[f.name] for f in schema]
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(arrays, schema)], schema=schema)

    return run


def with_text(docs: DataFrame, *columns: str) -> DataFrame:
    """Only the named columns and ``text``, a null text read as empty."""
    return docs.select(*columns, F.coalesce(F.col("text"), F.lit("")).alias("text"))
