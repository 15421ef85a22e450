"""Texts as code points, with words as Unicode sees them: longest runs of letters, marks and digits."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa

from lakekit.llm.text import Texts, Words, mix


@lru_cache(maxsize=1)
def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """Of every code point, whether it belongs to a word, and its lower-case form where that is a single one."""
    every = range(sys.maxunicode + 1)
    inside = np.fromiter((unicodedata.category(chr(c))[0] in "LM" or chr(c).isdecimal() for c in every), bool, len(every))
    lower = np.arange(len(every), dtype=np.uint32)
    for c in np.flatnonzero(inside).tolist():
        folded = chr(c).lower()
        if len(folded) == 1:
            lower[c] = ord(folded)
    return inside, lower


@lru_cache(maxsize=2)
def _letter_codes(fold_case: bool) -> np.ndarray:
    """A 64-bit code of every code point; looking it up costs less than mixing that of each letter of a text."""
    letters = _alphabet()[1] if fold_case else np.arange(sys.maxunicode + 1)
    return mix((letters.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


class LetterTexts(Texts):
    """Like :class:`Texts`, but ``data`` and all places count code points. Bytes that are not UTF-8 read as U+FFFD."""

    def __init__(self, column: pa.Array):
        super().__init__(column)
        data = self.data.tobytes()
        parts = [data[a:b].decode("utf-8", "replace") for a, b in zip(self.offsets.tolist(), self.offsets[1:].tolist())]
        self.offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64)))
        self.data = np.frombuffer("".join(parts).encode("utf-32-le"), dtype=np.uint32)

    def words(self) -> Words:
        return self.spans(_alphabet()[0][self.data])

    def _codes(self, fold_case: bool) -> np.ndarray:
        return _letter_codes(fold_case)[self.data]
