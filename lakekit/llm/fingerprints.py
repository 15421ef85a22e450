"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph is hashed to a wide vector of whole numbers, and a text's fingerprint is the sum of its
paragraphs' vectors, each place modulo a power of two. Paragraphs may therefore come in any order, and adding or
removing one adds or subtracts its vector without reading the rest. The vector has two parts:

* ``sums``: eight hashes of 32 bits. Equal multisets of paragraphs have equal sums, others practically never.
* ``tallies``: for each clause of the paragraph, 48 coin flips taken from its hash, three to a number. The
  squared distance of two texts' tallies estimates how many clauses they do not share, hence :func:`likeness`.

Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HASHES = 4
_NUMBERS = 16
_FIELD = 20  # bits of a tally; a text would need a million clauses to overflow one
_COINS = 1 | 1 << _FIELD | 1 << 2 * _FIELD
_LOW = (1 << 32) - 1
_CLAUSE_END = r"[.,;:!?\n。，、؟।]+"


def _hash_with(seed: int):
    return lambda paragraph: F.xxhash64(F.lit(seed), paragraph)


def _total(hashes: Column, part) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total + part(h))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: a struct of ``sums``, ``clauses`` (their number) and ``tallies`` for the column ``text``."""
    paragraphs, clauses = f"{name}_paragraphs", f"{name}_clauses"
    parts = F.transform(F.split(text, _CLAUSE_END), lambda c: F.trim(c))
    df = df.withColumns({
        paragraphs: F.split(text, "\n"),
        clauses: F.transform(F.filter(parts, lambda c: c != ""), lambda c: F.xxhash64(c)),
    })
    sums = []
    for seed in range(_HASHES):
        hashes = F.transform(paragraphs, _hash_with(seed))
        sums += [_total(hashes, lambda h: h.bitwiseAND(F.lit(_LOW))), _total(hashes, lambda h: F.shiftrightunsigned(h, 32))]
    tallies = [_total(F.col(clauses), lambda h, at=at: F.shiftrightunsigned(h, at).bitwiseAND(F.lit(_COINS)))
               for at in range(_NUMBERS)]
    return df.withColumn(name, F.struct(
        F.array(*[s.bitwiseAND(F.lit(_LOW)) for s in sums]).alias("sums"),
        F.size(clauses).alias("clauses"),
        F.array(*tallies).alias("tallies"),
    )).drop(paragraphs, clauses)


def as_text(fingerprint: str) -> Column:
    """A fingerprint in hexadecimal digits."""
    digits = lambda numbers, width: F.concat_ws("", F.transform(numbers, lambda n: F.lpad(F.hex(n), width, "0")))
    return F.concat(digits(F.col(fingerprint)["sums"], 8), digits(F.col(fingerprint)["tallies"], 3 * _FIELD // 4))


def _flips(fingerprint: Column) -> Column:
    """The 48 tallies, each less the half of all clauses that it would have by chance."""
    field = lambda n, k: F.shiftrightunsigned(n, k * _FIELD).bitwiseAND(F.lit((1 << _FIELD) - 1))
    split = F.flatten(F.transform(fingerprint["tallies"], lambda n: F.array(*[field(n, k) for k in range(3)])))
    return F.transform(split, lambda t: t - fingerprint["clauses"] / 2)


def likeness(a: str, b: str) -> Column:
    """Share of clauses that two fingerprinted texts have in common, from 0 to 1, give or take a tenth or two.

    Equal fingerprints have likeness 1, and a text without clauses has likeness 0 to one with some.
    """
    squares = lambda values: F.aggregate(values, F.lit(0.0), lambda total, v: total + v * v)
    x, y = _flips(F.col(a)), _flips(F.col(b))
    apart = F.try_divide(squares(F.zip_with(x, y, lambda p, q: p - q)), squares(x) + squares(y))
    empty = (F.col(a)["clauses"] == 0) | (F.col(b)["clauses"] == 0)
    return F.when(F.col(a) == F.col(b), 1.0).when(empty, 0.0).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - F.coalesce(apart, F.lit(1.0)))))


def with_next_text(docs: DataFrame, slice_rows: int = 1_000, most_slices: int = 100_000) -> DataFrame:
    """``doc_id``, ``text``, its ``fingerprint``, and the same two of the next document as ``next``.

    Documents follow each other by ``doc_id``, rows that share one by text; the first follows the last. A null
    text is empty, and documents without an id come first. Texts move once, into slices of the id range with about ``slice_rows`` documents each, more if
    there would be over ``most_slices``; the first document of every slice is also sent to the slice before it.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    low, high, rows = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    slices = max(1, min(rows // slice_rows, most_slices))
    number = F.coalesce(F.col("doc_id"), F.lit(low or 0))
    place = (number.cast("double") - float(low or 0)) / (float(high or 0) - float(low or 0) + 1)
    ids = docs.select(number.alias("doc_id"), F.floor(place * slices).alias("slice"))
    rows = with_fingerprint(docs.select("doc_id", F.floor(place * slices).alias("slice"), text.alias("text")), "text", "fingerprint")

    # One row per slice: its number and the first document of the next slice that has any.
    everything = Window.orderBy("slice")
    firsts = ids.groupBy("slice").agg(F.min("doc_id").alias("first_id"))
    around = everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = firsts.select(
        F.col("slice").alias("_slice"),
        F.coalesce(F.lead("first_id").over(everything), F.first("first_id").over(around)).alias("_first_id"))
    # At most ``most_slices`` rows of two numbers are broadcast.
    texts = docs.select(number.alias("_first_id"), text.alias("text")).join(F.broadcast(firsts), "_first_id")
    texts = texts.groupBy("_slice").agg(F.min("text").alias("text"))
    edges = with_fingerprint(texts, "text", "fingerprint").select("_slice", F.struct("text", "fingerprint").alias("_edge"))

    order = Window.partitionBy("slice").orderBy("doc_id", "text")
    following = F.lead(F.struct("text", "fingerprint")).over(order)
    return rows.withColumn("_next", following).join(edges, F.col("slice") == F.col("_slice")).select(
        "doc_id", "text", "fingerprint", F.coalesce("_next", "_edge").alias("next"))
