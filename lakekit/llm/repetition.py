"""Quality rules on repetition, from a suffix array over the words of each document.

Neighbours in the suffix array share the longest prefixes, so every word sequence that occurs twice in a text
shows as an interval of neighbours with a common prefix. The longest prefix that starts at a word therefore
gives the maximal repeat there; the union of those spans is the repeated part of the text.

The suffix array is built by prefix doubling over all documents of a slice at once: only suffixes that still
tie are sorted again, which in ordinary prose are few after the first rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakekit.llm.text import Texts, per_batch, slices, with_text

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat")


def longest_repeats(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For every word, the length of the longest sequence starting there that occurs elsewhere in its document.

    ``words`` are word hashes, ``doc`` the document number of each word, in ascending order.
    """
    n = len(words)
    if not n:
        return np.zeros(0, dtype=np.int64)
    # Equal words of one document get an equal rank: the number of suffixes that sort before their group.
    order = np.lexsort((words, doc))
    new = np.concatenate(([True], (words[order][1:] != words[order][:-1]) | (doc[order][1:] != doc[order][:-1])))
    begins = np.flatnonzero(new)
    rank = np.empty(n + 1, dtype=np.int64)
    rank[order] = np.repeat(begins, np.diff(np.append(begins, n)))
    rank[n] = -1
    limit = np.concatenate((np.searchsorted(doc, doc, side="right"), [n]))  # where each word's document ends
    levels, width = [rank.copy()], 1
    tied = order[np.repeat(np.diff(np.append(begins, n)) > 1, np.diff(np.append(begins, n)))]
    while len(tied):
        ahead = tied + width
        following = np.where(ahead < limit[tied], rank[np.minimum(ahead, n)], -1)
        sort = np.lexsort((following, rank[tied]))
        tied, following, group = tied[sort], following[sort], rank[tied][sort]
        new_group = np.concatenate(([True], group[1:] != group[:-1]))
        new = new_group | np.concatenate(([True], following[1:] != following[:-1]))
        at = np.arange(len(tied))
        within = at - np.maximum.accumulate(np.where(new_group, at, 0))
        first = np.maximum.accumulate(np.where(new, at, 0))
        rank[tied] = group + within[first]
        sizes = np.diff(np.append(np.flatnonzero(new), len(tied)))
        tied = tied[np.repeat(sizes > 1, sizes)]
        width *= 2
        levels.append(rank.copy())
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank[:n]] = np.arange(n)
    # Common prefix of neighbours: equal ranks at a level mean that many equal words.
    a, b = suffixes[:-1], suffixes[1:]
    pair = np.flatnonzero(levels[0][a] == levels[0][b])
    a, b = a[pair], b[pair]
    shared = np.zeros(len(pair), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + shared, b + shared
        ranks = levels[level]
        inside = (x < limit[a]) & (y < limit[b])
        equal = inside & (ranks[np.minimum(x, n)] == ranks[np.minimum(y, n)])
        shared += np.where(equal, 1 << level, 0)
    out = np.zeros(n, dtype=np.int64)
    np.maximum.at(out, a, shared)
    np.maximum.at(out, b, shared)
    return out


def _covered(at: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words of each document inside the union of the spans ``[at, at + length)``."""
    n = first[-1]
    reach = np.zeros(n + 1, dtype=np.int64)
    np.add.at(reach, at, 1)
    np.add.at(reach, at + length, -1)
    inside = np.concatenate(([0], np.cumsum(np.cumsum(reach[:n]) > 0)))
    return np.diff(inside[first])


def _most(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Largest value of each document, 0 where it has none."""
    out = np.zeros(len(first) - 1, dtype=np.int64)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = np.maximum.reduceat(values, first[full])
    return out


def measure_texts(texts: Texts, shortest: int) -> dict[str, np.ndarray]:
    """The measures of :func:`judge_repetition` for a batch of texts."""
    words = texts.words()
    hashes = texts.hashes(words.start, words.end)
    repeat = longest_repeats(hashes, words.doc)
    n_words = np.diff(words.first)
    starts_char = (texts.data & 0xC0) != 0x80
    chars = np.concatenate(([0], np.cumsum(starts_char, dtype=np.int64)))
    word_chars = np.concatenate(([0], np.cumsum(chars[words.end] - chars[words.start])))

    lines = texts.spans(texts.data != 0x0A)
    has_word = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_doc = lines.doc[has_word].astype(np.uint64)
    keys = np.stack((line_doc, texts.hashes(lines.start[has_word], lines.end[has_word])))
    order = np.lexsort(keys[::-1])
    same = (keys[:, order][:, 1:] == keys[:, order][:, :-1]).all(axis=0)
    dup_lines = np.bincount(line_doc[order][1:][same].astype(np.int64), minlength=len(texts))

    in_three = np.flatnonzero(repeat >= 3)
    maximal = np.flatnonzero(repeat >= shortest)
    return {
        "n_words": n_words,
        "word_chars": np.diff(word_chars[words.first]),
        "n_symbols": texts.count(_SYMBOL[texts.data]),
        "n_dup_lines": dup_lines,
        "n_repeat_words": _covered(in_three, np.full(len(in_three), 3), words.first),
        "covered_words": _covered(maximal, repeat[maximal], words.first),
        "longest_repeat": _most(repeat, words.first),
    }


def judge(measures: dict[str, np.ndarray], most_covered: float, longest: int, fewest_words: int) -> tuple[np.ndarray, np.ndarray]:
    """``base_failed`` and ``kept`` for measured texts; see :func:`judge_repetition`."""
    n_words = measures["n_words"]
    failed = (n_words < fewest_words) | (100 * measures["n_repeat_words"] > 50 * n_words)
    fine = (measures["covered_words"] <= most_covered * n_words) & (measures["longest_repeat"] <= longest)
    return failed, ~failed & fine


def judge_repetition(docs: DataFrame, shortest: int = 8, most_covered: float = 0.3, longest: int = 100,
                     fewest_words: int = 50) -> DataFrame:
    """Repetition of every document and whether it passes: ``doc_id``, the measures, ``base_failed``, ``kept``.

    Measures: ``n_words`` and ``word_chars`` (code points in words); ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, words in runs of three
    that occur twice or more; ``covered_words``, words in repeats of at least ``shortest`` words;
    ``longest_repeat`` in words. All are 0 for an empty or null text. Repeated rows stay repeated.

    ``base_failed``: fewer than ``fewest_words`` words, or more than half of them in repeated runs of three.
    ``kept``: not failed, at most ``most_covered`` of the words in long repeats, and no repeat over ``longest``.
    """
    schema = pa.schema([("doc_id", pa.int64()), *((m, pa.int64()) for m in MEASURES),
                        ("base_failed", pa.bool_()), ("kept", pa.bool_())])

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        measures = measure_texts(Texts(batch.column("text")), shortest)
        failed, kept = judge(measures, most_covered, longest, fewest_words)
        return {"doc_id": batch.column("doc_id"), **measures, "base_failed": failed, "kept": kept}

    columns = ", ".join(f"{m} long" for m in MEASURES)
    return with_text(docs, "doc_id").mapInArrow(
        per_batch(run, schema), f"doc_id long, {columns}, base_failed boolean, kept boolean")


def keep_unrepetitive(docs: DataFrame, shortest: int = 8, most_covered: float = 0.3, longest: int = 100,
                      fewest_words: int = 50) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_repetition` keeps, unchanged."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                measures = measure_texts(Texts(part.column("text")), shortest)
                yield part.filter(pa.array(judge(measures, most_covered, longest, fewest_words)[1]))

    return docs.mapInArrow(run, docs.schema)
