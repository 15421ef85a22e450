"""Masked pseudo-likelihood of documents under a small window network.

Each word of a text is hidden in turn and predicted from two words on either side; the sum of the conditional
log-probabilities scores the document. A word's probability has two factors: that of its class given the words
around it, from the network, and its share of all occurrences of its class. Over all words these add up to one.

Classes hold words that keep like company. Every frequent word has a vector that sums up its neighbours in the whole
corpus, pulled towards what words spelt alike have, and the vectors are clustered. Rarer words get their class
from their spelling. So a wrong word mostly belongs to another class than the right one, even if both are as frequent.

Only the list of frequent words has a fixed size, so that every task can hold it. All words, with their counts and
classes, are a table that is joined to the rarer words of the documents. Texts are read twice, to count words and to
turn each document into the numbers of its words; the rest works on those. In training every task fits a copy of
the network to the words of its documents, and the copies are averaged, by the words each has seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.llm.text import Texts
from lakekit.sources.sinks import stored

LISTED = 1 << 16  # even, so that the partner of a listed word is listed
CLASSES = 64
_ALONE = 16  # the most frequent words, each a class of its own
_SIDE = 2
_SIZE = 16
_HIDDEN = 32
_SHAPES = ((CLASSES + 1, _SIZE), (2 * _SIDE * _SIZE, _HIDDEN), (_HIDDEN,), (_HIDDEN, CLASSES), (CLASSES,))
_AT_ONCE = 512
_PORTION = 1 << 17  # words handled at once, apart from single documents that are longer
_PIECES = 1 << 14
_SPELLING = 20.0  # how many neighbours the spelling of a word counts for: words seen under five times go mostly by it
_ONE = 1 << 30  # log-probabilities are added up as whole multiples of 1 / _ONE, so that no order of adding matters
_WORD = r"[\p{L}\p{M}\p{Nd}]+"

Batches = Iterator[pa.RecordBatch]


def words_of(text: str) -> Column:
    """The words of a text: longest runs of letters, marks and digits, in lower case. A null text has none."""
    return F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(_WORD), F.lit(0))


def number_words(docs: DataFrame) -> DataFrame:
    """Every distinct ``word`` with its count ``n`` and its ``place`` by falling count, ties by code point, from 0."""
    counts = docs.select(F.explode(words_of("text")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ranges = stored(counts.repartitionByRange(F.desc("n"), "word").withColumn("part", F.spark_partition_id()), "words")
    # One row per range of words.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("part").agg(F.count(F.lit(1)).alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("n"), "word")) - 1
    return ranges.withColumn("within", within).join(offsets, "part").select(
        "word", "n", (F.col("offset") + F.col("within")).alias("place"))


# -- documents as numbers ---------------------------------------------------------------------------------------

def _binary(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """The numbers of each document as one binary value."""
    offsets = (first * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _numbers(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of :func:`_binary`: all numbers, and the first of each document."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    size = np.dtype(kind).itemsize
    return np.frombuffer(values.tobytes(), kind), (offsets - offsets[0]) // size


def _portions(batches: Batches, sizes: Callable[[pa.RecordBatch], np.ndarray]) -> Batches:
    """Consecutive parts of the batches with up to ``_PORTION`` words, one document at least."""
    for batch in batches:
        ends, at = np.cumsum(sizes(batch)), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + _PORTION, side="right")))
            yield batch.slice(at, upto - at)
            at = upto


def _stored_sizes(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("words").to_numpy()


def as_places(docs: DataFrame, listed: pa.Array) -> DataFrame:
    """Each document as the places of its words: ``row``, ``doc_id``, ``words``, ``places`` and ``rare``.

    ``places`` holds 32-bit numbers, one past the list for words that are not ``listed``; these are in ``rare``.
    """
    rare_type = pa.list_(pa.struct([("at", pa.int32()), ("word", pa.string())]))

    def run(batches: Batches) -> Batches:
        for part in _portions(batches, lambda b: b.column("spelt").value_lengths().to_numpy()):
            words = part.column("spelt").flatten()
            first = np.concatenate(([0], np.cumsum(part.column("spelt").value_lengths().to_numpy())))
            places = pc.index_in(words, value_set=listed).fill_null(len(listed)).to_numpy().astype(np.int32)
            rare = np.flatnonzero(places == len(listed))
            at = (rare - first[np.searchsorted(first, rare, side="right") - 1]).astype(np.int32)
            entries = pa.StructArray.from_arrays([pa.array(at), words.take(pa.array(rare)).cast(pa.string())], names=["at", "word"])
            offsets = pa.array(np.searchsorted(rare, first).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"), pa.array(np.diff(first).astype(np.int32)), _binary(places, first),
                 pa.ListArray.from_arrays(offsets, entries).cast(rare_type)],
                names=["row", "doc_id", "words", "places", "rare"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), words_of("text").alias("spelt"))
    return stored(rows.mapInArrow(run, "row long, doc_id long, words int, places binary, rare array<struct<at int, word string>>"),
                  "places")


def neighbours(values: np.ndarray, first: np.ndarray, edge: int) -> np.ndarray:
    """The values on either side of each word within its document, ``edge`` beyond its ends."""
    n = len(values)
    begin, end = np.repeat(first[:-1], np.diff(first)), np.repeat(first[1:], np.diff(first))
    at = np.arange(n)
    sides = []
    for shift in (*range(-_SIDE, 0), *range(1, _SIDE + 1)):
        other = at + shift
        sides.append(np.where((other >= begin) & (other < end), values[np.clip(other, 0, max(0, n - 1))], edge))
    return np.stack(sides, axis=1)


# -- classes ----------------------------------------------------------------------------------------------------

class Classes(NamedTuple):
    """Class of each listed word, by place, and what gives other words theirs: vectors of pieces, and of classes."""

    listed: np.ndarray
    pieces: np.ndarray
    centres: np.ndarray

    def of(self, words: pa.Array, places: np.ndarray) -> np.ndarray:
        out = nearest(spelt(words, self.pieces), self.centres) + _ALONE
        known = places < len(self.listed)
        out[known] = self.listed[places[known]]
        return out


def _pieces(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all runs of three bytes in each word, its ends included, and the first of each word."""
    texts = Texts(words)
    data = np.concatenate(([0], texts.data, [0])).astype(np.uint64)
    before, after = data[:-2].copy(), data[2:].copy()
    before[texts.offsets[:-1]] = 0
    after[texts.offsets[1:] - 1] = 0
    codes = (before << np.uint64(16) | data[1:-1] << np.uint64(8) | after) * np.uint64(0x9E3779B97F4A7C15)
    return (codes >> np.uint64(50)).astype(np.int64), texts.offsets


def spelt(words: pa.Array, pieces: np.ndarray) -> np.ndarray:
    """The mean vector of each word's pieces."""
    if not len(words):
        return np.zeros((0, pieces.shape[1]))
    numbers, first = _pieces(words)
    return np.add.reduceat(pieces[numbers], first[:-1]) / np.diff(first)[:, None]


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The centre in whose direction each vector points most."""
    return (vectors @ centres.T).argmax(axis=1)


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _company(places: DataFrame, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the vectors of all neighbours of every listed word, less what chance would give, and their number.

    The vectors of the neighbours are random ones.
    """
    n_listed = len(counts)
    vectors = np.zeros((n_listed + 2, _SIZE))  # then other words, and places beyond the ends
    vectors[:n_listed] = np.random.default_rng(1).normal(size=(n_listed, _SIZE))
    vectors[:n_listed] -= np.average(vectors[:n_listed], axis=0, weights=counts)
    columns = [f"v{k}" for k in range(_SIZE)]

    def add_up(batches: Batches) -> Batches:
        sums = np.zeros((_SIZE + 1, n_listed + 1))
        for part in _portions(batches, _stored_sizes):
            own, first = _numbers(part.column("places"), np.int32)
            around = neighbours(own, first, n_listed + 1)
            total = sum(vectors[side] for side in around.T)
            for k in range(_SIZE):
                sums[k] += np.bincount(own, total[:, k], n_listed + 1)
            sums[_SIZE] += np.bincount(own, (around < n_listed).sum(axis=1), n_listed + 1)
        seen = np.flatnonzero(sums[_SIZE, :n_listed])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(s[seen]) for s in sums)], names=["place", *columns, "n"])

    schema = ", ".join(["place long", *(f"{c} double" for c in columns), "n double"])
    summed = places.select("words", "places").mapInArrow(add_up, schema).groupBy("place").agg(
        *[F.sum(c).alias(c) for c in (*columns, "n")]).toArrow()  # one row per listed word at most
    out = np.zeros((n_listed, _SIZE + 1))
    out[summed["place"].to_numpy()] = np.stack([summed[c].to_numpy() for c in (*columns, "n")], axis=1)
    return out[:, :_SIZE], out[:, _SIZE]


def make_classes(places: DataFrame, words: pa.Array, counts: np.ndarray) -> Classes:
    """Cluster the listed words, given in order of ``place``, by the company they keep."""
    company, n = _company(places, counts)
    numbers, first = _pieces(words)
    owner = np.repeat(np.arange(len(words)), np.diff(first))
    # Each word counts by the root of its occurrences, or the most frequent ones would decide alone.
    weight = 1 / np.sqrt(np.maximum(n, 1))
    pieces = np.stack([np.bincount(numbers, (company[:, k] * weight)[owner], _PIECES) for k in range(_SIZE)], axis=1)
    pieces /= (np.bincount(numbers, (n * weight)[owner], _PIECES) + _SPELLING)[:, None]
    vectors = _directions((company + _SPELLING * spelt(words, pieces)) / (n + _SPELLING)[:, None])

    rest, mass = vectors[_ALONE:], np.sqrt(counts[_ALONE:])
    if not len(rest):
        return Classes(np.arange(len(words)), pieces, np.zeros((1, _SIZE)))
    centres = rest[: CLASSES - _ALONE]  # the most frequent ones
    for _ in range(20):
        group = nearest(rest, centres)
        sums = np.stack([np.bincount(group, rest[:, k] * mass, len(centres)) for k in range(_SIZE)], axis=1)
        filled = np.bincount(group, minlength=len(centres)) > 0
        centres = np.where(filled[:, None], _directions(sums), centres)
    return Classes(np.concatenate((np.arange(_ALONE), nearest(rest, centres) + _ALONE)), pieces, centres)


def with_classes(numbered: DataFrame, classes: Classes) -> tuple[DataFrame, np.ndarray]:
    """All words with ``class`` and ``share`` (logarithm of their part of the class, in units of 1 / ``_ONE``), and the
    occurrences of every class.
    """
    def classify(batches: Batches) -> Batches:
        for batch in batches:
            found = classes.of(batch.column("word"), batch.column("place").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())], names=["word", "n", "place", "class"])

    words = stored(numbered.mapInArrow(classify, "word string, n long, place long, class long"), "classes")
    totals = np.ones(CLASSES)
    for number, n in words.groupBy("class").agg(F.sum("n")).collect():  # one row per class
        totals[number] = n
    total = F.element_at(F.array(*[F.lit(float(t)) for t in totals]), F.col("class").cast("int") + 1)
    return words.withColumn("share", F.floor(F.log(F.col("n") / total) * _ONE)), totals


def as_classes(places: DataFrame, words: DataFrame, n_listed: int) -> DataFrame:
    """Each document as the classes of its words, before and after every fifth word gave way to its partner.

    Partners are the words at places 0 and 1, 2 and 3, and so on; the last of an odd number is its own. Returns
    ``doc_id``, ``words``, ``classes``, ``altered`` (a byte for each word), and ``share``, ``altered_share``, the sums over
    all words.
    """
    top = words.where(F.col("place") < n_listed).select("place", "class", "share").toArrow().sort_by("place")
    class_of, share_of = (np.append(top[c].to_numpy(), 0) for c in ("class", "share"))  # at most LISTED rows
    partner = np.arange(n_listed + 1) ^ 1
    partner[partner >= n_listed] -= 1 if n_listed % 2 else 0
    partner[n_listed] = n_listed

    pair = Window.partitionBy(F.floor(F.col("place") / 2)).orderBy("place")
    own = F.struct("class", "share")
    others = words.where(F.col("place") >= n_listed).select(
        "word", "class", "share", F.coalesce(F.lead(own).over(pair), F.lag(own).over(pair), own).alias("partner"))
    # A word that is not listed is rare, so no key of this join is hot.
    swapped = (F.col("at") % 5 == 4)
    other = lambda field: F.when(swapped, F.col("partner")[field]).otherwise(F.col(field))
    rare = places.select("row", F.inline("rare")).join(others, "word").groupBy("row").agg(
        F.collect_list(F.col("at") * F.lit(1 << 16).cast("long") + F.col("class") * 256 + other("class")).alias("found"),
        F.sum("share").alias("share"), F.sum(other("share")).alias("altered_share"))
    joined = places.select("row", "doc_id", "words", "places").join(rare, "row", "left").select(
        "doc_id", "words", "places", "found", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("share", "altered_share")])

    def run(batches: Batches) -> Batches:
        for part in _portions(batches, _stored_sizes):
            own, first = _numbers(part.column("places"), np.int32)
            at = np.arange(len(own)) - np.repeat(first[:-1], np.diff(first))
            new = np.where(at % 5 == 4, partner[own], own)
            found = part.column("found")
            codes = found.flatten().to_numpy()
            spots = np.repeat(first[:-1], found.value_lengths().fill_null(0).to_numpy()) + (codes >> 16)
            classes, altered = class_of[own].astype(np.uint8), class_of[new].astype(np.uint8)
            classes[spots], altered[spots] = codes >> 8 & 255, codes & 255
            sums = [np.diff(np.concatenate(([0], np.cumsum(share_of[p])))[first]) for p in (own, new)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("words"), _binary(classes, first), _binary(altered, first),
                 pa.array(sums[0] + part.column("share").to_numpy()), pa.array(sums[1] + part.column("altered_share").to_numpy())],
                names=["doc_id", "words", "classes", "altered", "share", "altered_share"])

    return stored(joined.mapInArrow(
        run, "doc_id long, words int, classes binary, altered binary, share long, altered_share long"), "coded")


# -- the network ------------------------------------------------------------------------------------------------

def new_weights(class_totals: np.ndarray, seed: int = 0) -> list[np.ndarray]:
    """Small random weights; the last layer starts from how common each class is."""
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.5 if i == 0 else shape[0] ** -0.5, shape).astype(np.float32) for i, shape in enumerate(_SHAPES)]
    weights[2][:] = 0
    weights[3] *= 0.1
    weights[4] = np.log(class_totals / class_totals.sum()).astype(np.float32)
    return weights


def _forward(weights: list[np.ndarray], around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inputs = weights[0][around].reshape(len(around), -1)
    hidden = np.tanh(inputs @ weights[1] + weights[2])
    scores = hidden @ weights[3] + weights[4]
    return inputs, hidden, scores - scores.max(axis=1, keepdims=True)


def _fit(weights: list[np.ndarray], squares: list[np.ndarray], around: np.ndarray, wanted: np.ndarray, rate: float) -> None:
    """One pass of gradient descent, changing ``weights`` in place.

    Each weight has a step size of its own, which shrinks with the ``squares`` of its gradients so far. Weights of rare
    classes therefore learn as fast as others, and a small corpus is enough.
    """
    for at in range(0, len(wanted), _AT_ONCE):
        sides, goal = around[at : at + _AT_ONCE], wanted[at : at + _AT_ONCE]
        inputs, hidden, scores = _forward(weights, sides)
        error = np.exp(scores)
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(goal)), goal] -= 1
        error /= np.float32(len(goal))
        back = (error @ weights[3].T) * (1 - hidden * hidden)
        to_inputs = (back @ weights[1].T).reshape(-1)
        places = (sides.reshape(-1, 1) * _SIZE + np.arange(_SIZE)).reshape(-1)
        embeddings = np.bincount(places, to_inputs, weights[0].size).reshape(weights[0].shape).astype(np.float32)
        gradients = (embeddings, inputs.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0))
        for weight, square, gradient in zip(weights, squares, gradients):
            square += gradient * gradient
            weight -= np.float32(rate) * gradient / np.sqrt(square)


def train(coded: DataFrame, class_totals: np.ndarray, rounds: int, rate: float) -> list[np.ndarray]:
    """Fit the network to every word of every document, ``rounds`` times."""
    weights = new_weights(class_totals)
    sizes = [int(np.prod(shape)) for shape in _SHAPES]

    def fit(batches: Batches, number: int, weights: list[np.ndarray]) -> Batches:
        own, seen = [w.copy() for w in weights], 0
        squares = [np.full(w.shape, 1e-8, np.float32) for w in weights]
        for part in _portions(batches, _stored_sizes):
            classes, first = _numbers(part.column("classes"), np.uint8)
            _fit(own, squares, neighbours(classes, first, CLASSES), classes, rate / (1 + number))
            seen += len(classes)
        if seen:
            values = np.concatenate([w.reshape(-1) for w in own]).astype(np.float64) * seen
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(-1, len(values)), pa.int32()), pa.array(np.append(float(seen), values))], names=["place", "value"])

    for number in range(rounds):
        step = lambda batches, number=number, weights=weights: fit(batches, number, weights)
        sums = coded.select("words", "classes").mapInArrow(step, "place int, value double").groupBy("place").agg(F.sum("value")).collect()
        if not sums:
            break
        values = np.zeros(1 + sum(sizes))
        for place, value in sums:  # one row per weight of the network
            values[place + 1] = value
        means = (values[1:] / values[0]).astype(np.float32)
        weights = [part.reshape(shape) for part, shape in zip(np.split(means, np.cumsum(sizes)[:-1]), _SHAPES)]
    return weights


def class_log_probabilities(weights: list[np.ndarray], classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log-probability of every word's class given its neighbours, in units of 1 / ``_ONE``."""
    # What a pair of neighbours on one side adds to the hidden layer is looked up.
    sides = [weights[0] @ part for part in np.split(weights[1], 2 * _SIDE)]
    before, after = ((a[:, None] + b).reshape(-1, _HIDDEN) for a, b in (sides[:2], sides[2:]))
    around = neighbours(classes, first, CLASSES).astype(np.int64)
    left, right = around[:, 0] * (CLASSES + 1) + around[:, 1], around[:, 2] * (CLASSES + 1) + around[:, 3]
    out = np.zeros(len(classes), np.int64)
    for at in range(0, len(classes), _AT_ONCE):
        here = slice(at, at + _AT_ONCE)
        scores = np.tanh(before[left[here]] + after[right[here]] + weights[2]) @ weights[3] + weights[4]
        scores -= scores.max(axis=1, keepdims=True)
        total = np.exp(scores.astype(np.float32)).sum(axis=1, dtype=np.float64)
        exact = scores[np.arange(len(scores)), classes[here]] - np.log(total)
        # Sums in the network depend a little on what else is computed at once; rounding coarsely hides that.
        out[here] = np.round(exact * (1 << 20)).astype(np.int64) * (_ONE >> 20)
    return out


def score_documents(docs: DataFrame, rounds: int = 2, rate: float = 0.1) -> DataFrame:
    """Fit the model to all ``docs`` and score each: ``doc_id``, ``words``, ``log_likelihood``, ``score``, ``altered_score``.

    ``log_likelihood`` is the sum over all words and ``score`` their mean. ``altered_score`` is the mean after every
    fifth word gave way to another of like frequency; sound text should score better than that. A text without words,
    a null one included, has sum 0 and null means. Repeated rows stay repeated and score the same.
    """
    numbered = stored(number_words(docs), "numbered")
    top = numbered.where(F.col("place") < LISTED).toArrow().sort_by("place")  # at most LISTED rows
    listed = top["word"].combine_chunks().cast(pa.string())
    places = as_places(docs, listed)
    if not len(listed):
        none = F.lit(None).cast("double")
        return places.select("doc_id", "words", F.lit(0.0).alias("log_likelihood"), none.alias("score"), none.alias("altered_score"))
    words, class_totals = with_classes(numbered, make_classes(places, listed, top["n"].to_numpy().astype(np.float64)))
    coded = as_classes(places, words, len(listed))
    weights = [w.astype(np.float64) for w in train(coded, class_totals, rounds, rate)]

    def run(batches: Batches) -> Batches:
        for part in _portions(batches, _stored_sizes):
            sums = []
            for column, share in (("classes", "share"), ("altered", "altered_share")):
                classes, first = _numbers(part.column(column), np.uint8)
                total = np.concatenate(([0], np.cumsum(class_log_probabilities(weights, classes, first))))
                sums.append(pa.array((np.diff(total[first]) + part.column(share).to_numpy()) / _ONE))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("words"), *sums],
                                             names=["doc_id", "words", "log_likelihood", "altered"])

    scored = coded.mapInArrow(run, "doc_id long, words int, log_likelihood double, altered double")
    return scored.select("doc_id", "words", "log_likelihood", F.try_divide("log_likelihood", "words").alias("score"),
                         F.try_divide("altered", "words").alias("altered_score"))
