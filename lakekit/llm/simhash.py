"""Near-duplicate documents by SimHash fingerprints, joined on the balls around them.

A fingerprint has a bit for every bit of a 64-bit shingle hash: set if most of the document's shingles have it
set. Documents that share most shingles therefore differ in few bits. To find fingerprints at most ``2 * radius``
bits apart, each emits every variant of itself within ``radius`` bits. Two that are near enough meet in the
middle: they have a variant in common, on which the rows are shuffled.

Only distinct fingerprints take part, so a variant collects no more of them than a ball has points (65 for a
radius of 1), however many copies a text has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.llm.text import per_batch
from lakekit.operators.components import connected_components
from lakekit.sources.sinks import stored

_SEED = 42
_PIECE_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _word_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in parts of about a megabyte, so that a very long text needs little memory."""
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + _PIECE_BYTES)
        end = space.start() if space else len(text)
        yield text[at:end].split()
        at = end


def fingerprint(text: str, width: int = 3) -> int:
    """The SimHash of a text's runs of ``width`` words, repeats included, with A-Z read as a-z.

    A text with fewer words has its whole sequence as its only run; without words the fingerprint is zero.
    """
    ones, runs, kept = np.zeros(64, dtype=np.int64), 0, []

    def add(shingles: list[bytes]) -> None:
        nonlocal ones, runs
        hashes = np.array([xxhash.xxh64_intdigest(s, _SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        runs += len(shingles)

    for words in _word_pieces(text.encode().lower()):
        kept += words
        if len(kept) >= width:
            add([b" ".join(kept[i : i + width]) for i in range(len(kept) - width + 1)])
            kept = kept[len(kept) - width + 1 :]
    if not runs and kept:
        add([b" ".join(kept)])
    return int.from_bytes(np.packbits(2 * ones > runs, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row of ``docs``; a null text counts as empty."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        prints = [fingerprint(text, width) for text in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "fingerprint": np.array(prints, dtype=np.uint64).view(np.int64)}

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(per_batch(run, schema), "doc_id long, fingerprint long")


def variants(fingerprint: str, radius: int) -> Column:
    """Every 64-bit number that differs from ``fingerprint`` in at most ``radius`` bits."""
    masks = [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(64), k)]
    signed = np.array(masks, dtype=np.uint64).view(np.int64).tolist()
    return F.transform(F.lit(signed), lambda mask: F.col(fingerprint).bitwiseXOR(mask))


def near_fingerprints(prints: DataFrame, radius: int = 1) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fingerprint`` at most ``2 * radius`` bits apart.

    All fingerprints that share a variant are that near to each other, so linking each with the least of them
    connects the same ones as linking every pair would.
    """
    met = prints.select("fingerprint").distinct().select("fingerprint", F.explode(variants("fingerprint", radius)).alias("variant"))
    groups = met.groupBy("variant").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    links = groups.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).where("a < b").distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2 * radius)


def simhash_groups(docs: DataFrame, width: int = 3, radius: int = 1) -> DataFrame:
    """The group of every document: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``2 * radius`` bits; ``component_id`` is the
    least ``doc_id`` that links lead to. Documents without words have fingerprint zero and are linked like any
    other. Repeated rows stay repeated, rows without an id are in groups like others but never name one that has
    ids, and an empty table gives no rows.
    """
    prints = stored(with_fingerprints(docs, width), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    components = connected_components(near_fingerprints(prints, radius))
    placed = classes.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    named = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(placed.join(named, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
