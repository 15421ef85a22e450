"""Language identification with a small convolutional network over bytes.

Filters of two to four bytes slide over a fixed-length window; the greatest response of each filter over the
window feeds a softmax over the languages. The network is trained with numpy on windows of labelled texts, and
a text's prediction is the mean over all its windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.llm.text import Texts, per_batch, with_text

WINDOW = 256
_WIDTHS = (2, 3, 4)
_FILTERS = 16  # of each width
_SIZE = 8  # numbers that stand for a byte
_SPAN = max(_WIDTHS)
_ROWS_AT_ONCE = 64

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 0x20


class Network(NamedTuple):
    languages: list[str]
    bytes_: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def windows(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts as rows of bytes, zeros past a text's end, and the first row of each text.

    A window has the start of the next one at its end, so that no run of bytes is missed between them.
    """
    lengths = np.diff(texts.offsets)
    first = np.concatenate(([0], np.cumsum(-(-lengths // WINDOW))))
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    start = texts.offsets[text] + (np.arange(first[-1]) - first[text]) * WINDOW
    at = start[:, None] + np.arange(WINDOW + _SPAN - 1)
    inside = at < texts.offsets[text + 1][:, None]
    return np.where(inside, _FOLD[texts.data[np.minimum(at, max(0, len(texts.data) - 1))]] if len(at) else 0, 0), first


def _patches(net: Network, rows: np.ndarray) -> np.ndarray:
    """The numbers of the bytes under the filters at every place of every window."""
    numbers = net.bytes_[rows]
    return np.concatenate([numbers[:, k : k + WINDOW] for k in range(_SPAN)], axis=2)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def predict_windows(net: Network, rows: np.ndarray) -> np.ndarray:
    """Probability of each language for each window."""
    out = []
    for at in range(0, len(rows), _ROWS_AT_ONCE):
        patches = _patches(net, rows[at : at + _ROWS_AT_ONCE])
        found = (patches.reshape(-1, patches.shape[2]) @ net.filters).reshape(*patches.shape[:2], -1).max(axis=1)
        out.append(_softmax(np.maximum(found + net.bias, 0) @ net.out + net.out_bias))
    return np.concatenate(out) if out else np.zeros((0, len(net.languages)), np.float32)


def train_network(rows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 12, seed: int = 0) -> Network:
    """Fit a network to windows and their language numbers by gradient descent with adaptive steps (Adam)."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    # Narrow filters are wide ones whose last bytes count nothing.
    counts = np.concatenate([np.repeat((np.arange(_SPAN) < w).astype(np.float32), _SIZE)[:, None].repeat(_FILTERS, 1)
                             for w in _WIDTHS], axis=1)
    n_filters = counts.shape[1]
    weights = [rng.normal(0, 1, (256, _SIZE)).astype(np.float32), normal(_SPAN * _SIZE, n_filters) * counts,
               np.zeros(n_filters, np.float32), normal(n_filters, len(languages)), np.zeros(len(languages), np.float32)]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    step = 0
    for _ in range(epochs):
        shuffled = rng.permutation(len(rows))
        for at in range(0, len(rows), _ROWS_AT_ONCE):
            batch = shuffled[at : at + _ROWS_AT_ONCE]
            net = Network(languages, *weights)
            patches = _patches(net, rows[batch])
            responses = (patches.reshape(-1, patches.shape[2]) @ net.filters).reshape(*patches.shape[:2], -1)
            best = responses.argmax(axis=1)
            active = np.take_along_axis(responses, best[:, None], axis=1)[:, 0] + net.bias
            hidden = np.maximum(active, 0)
            error = _softmax(hidden @ net.out + net.out_bias)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            back = (error @ net.out.T) * (active > 0)
            chosen = patches[np.arange(len(batch))[:, None], best]  # the patch that each filter answered to
            to_bytes = (back[:, :, None] * net.filters.T).reshape(len(batch), n_filters, _SPAN, _SIZE)
            seen = rows[batch][np.arange(len(batch))[:, None, None], best[:, :, None] + np.arange(_SPAN)]
            byte_slopes = np.zeros_like(net.bytes_)
            np.add.at(byte_slopes, seen, to_bytes)
            slopes = [byte_slopes, np.einsum("nf,nfp->pf", back, chosen) * counts, back.sum(axis=0),
                      hidden.T @ error, error.sum(axis=0)]
            step += 1
            for w, g, (m, v) in zip(weights, slopes, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return Network(languages, *weights)


def train_on(labelled: DataFrame, per_language: int = 1_500, seed: int = 0) -> Network | None:
    """Train on ``text`` and ``lang`` of labelled documents; rows that lack either are left out.

    About ``per_language`` documents of each language are chosen by a hash, and one window from a chosen place in
    each is brought to the driver, so the sample is bounded however large the table is. None without any rows.
    """
    rows = labelled.where("lang is not null and text is not null and text != ''")
    pick = F.xxhash64(F.lit(seed), "doc_id", "text")
    counts = dict(rows.groupBy("lang").count().collect())  # one row a language
    if not counts:
        return None
    chance = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, per_language / n)])[F.col("lang")]
    place = F.pmod(pick, F.greatest(F.lit(1), F.char_length("text") - WINDOW + 1)).cast("int") + 1
    sample = rows.where(F.shiftrightunsigned(pick, 32) / float(1 << 32) < chance)
    sample = sample.select("lang", F.substring("text", place, F.lit(WINDOW)).alias("text")).toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["lang", "text"])
    languages = sorted(sample["lang"].unique())
    rows, first = windows(Texts(pa.array(sample["text"], pa.string())))
    return train_network(rows[first[:-1]], np.searchsorted(languages, sample["lang"]), languages, seed=seed)


def predict_language(docs: DataFrame, net: Network | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the mean probability of that language) for every document.

    All windows of the whole text count, by their length. A text that is null or has no letter is ``und`` with
    score 0, as is every text if there is no network.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        letters = pc.match_substring_regex(batch.column("text"), r"\p{L}").to_numpy(zero_copy_only=False)
        label = np.full(batch.num_rows, "und", dtype=object)
        score = np.zeros(batch.num_rows)
        if net and letters.any():
            rows, first = windows(Texts(batch.column("text")))
            weight = (rows[:, :WINDOW] != 0).sum(axis=1, keepdims=True)
            full = np.flatnonzero(np.diff(first))
            means = np.add.reduceat(predict_windows(net, rows) * weight, first[full]) / np.maximum(1, np.add.reduceat(weight, first[full]))
            label[full] = np.array(net.languages, dtype=object)[means.argmax(axis=1)]
            score[full] = np.clip(means.max(axis=1), 0, 1)
            label[~letters], score[~letters] = "und", 0
        return {"doc_id": batch.column("doc_id"), "lang_pred": label, "score": score}

    return with_text(docs, "doc_id").mapInArrow(per_batch(run, schema), "doc_id long, lang_pred string, score double")
