"""Groups of near-duplicate documents by a multi-index join of min-hash signatures.

1. A document becomes its set of word shingles and a signature: per hash function, a few bits of the least
   hash over the set. Two signatures differ in about the share of places by which their sets differ.
2. Signatures are cut into chunks. Two that differ in few places have, by the pigeonhole principle, a chunk that
   differs in at most one; leaving out each place of a chunk in turn gives keys that such pairs share.
3. Pairs that share a key and whose signatures are near enough link documents to candidate groups.
4. Within each group the full sets are compared, all at once by matrix products, in blocks of bounded size. In a
   group of several blocks a few leaders come to every block first. Sets that their links connect need no more
   comparison among themselves, so a large group of near copies takes one pass; only sets that stay apart from the
   group's largest cluster are then compared with all others.

Documents with equal sets are one class throughout, so thousands of copies cost as much as one. The only
inexact step is the search for candidates; ``miss`` bounds the chance that it overlooks a link.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.llm.text import Texts, mix, per_batch, shingles
from lakekit.operators.components import connected_components
from lakekit.sources.sinks import stored

_CHUNK = 6  # places of a chunk; keys leave out one, so they hold five
_HASH_BITS = 48
_SMALL_BUCKET = 32
_BLOCK_SHINGLES = 1 << 20
_BLOCK_SETS = 1_000  # two blocks make a matrix of 2,000 x 2,000, some 16 MB
_MATRIX_CELLS = 1 << 21
_LEADERS = 32


def chunks_needed(similarity: float, miss: float) -> int:
    """Chunks that make a pair at the threshold differ in two places or more of every one with chance ``miss``."""
    fails = 1 - similarity**_CHUNK - _CHUNK * (1 - similarity) * similarity ** (_CHUNK - 1)
    return math.ceil(math.log(miss) / math.log(fails)) if 0 < fails < 1 else 1


def farthest(similarity: float, places: int, miss: float) -> int:
    """Distance that signatures of a pair at the threshold exceed with a chance below ``miss``."""
    p, rest = 1 - similarity, 1.0
    for d in range(places):
        rest -= math.comb(places, d) * p**d * similarity ** (places - d)
        if rest < miss:
            return d
    return places


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each document, in ascending order, and where each document's set begins.

    Words are compared with A-Z read as a-z.
    """
    words = texts.words()
    hashes, first = shingles(texts.hashes(words.start, words.end, fold_case=True), words.first, width)
    doc = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
    keys = np.sort(doc << np.uint64(_HASH_BITS) | hashes >> np.uint64(64 - _HASH_BITS))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    begin = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(_HASH_BITS))
    return keys & np.uint64((1 << _HASH_BITS) - 1), begin


def sketch(texts: Texts, width: int, places: int) -> dict[str, np.ndarray | list]:
    """Per document the size of its set, a hash of the whole set and its signature (16 bits a place)."""
    keys, begin = shingle_sets(texts, width)
    sizes = np.diff(begin)
    full = np.flatnonzero(sizes)
    whole = np.zeros(len(texts), dtype=np.uint64)
    signature = np.zeros((len(texts), places), dtype=np.uint16)
    if len(full):
        at = begin[full]
        whole[full] = mix(np.add.reduceat(mix(keys + np.uint64(1)), at) + sizes[full].astype(np.uint64))
        factors = mix(np.arange(1, places + 1, dtype=np.uint64)) | np.uint64(1)
        spread = mix(keys)
        for k, factor in enumerate(factors):
            signature[full, k] = mix(np.minimum.reduceat(spread * factor, at)).astype(np.uint16)
    return {"n_shingles": sizes, "node": whole.view(np.int64), "signature": [s.tobytes() for s in signature]}


def _sketches(docs: DataFrame, width: int, places: int) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()),
                        ("node", pa.int64()), ("signature", pa.binary())])

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        return {"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                **sketch(Texts(batch.column("text")), width, places)}

    return _keyed(docs).mapInArrow(
        per_batch(run, schema), "doc_id long, text_key long, n_shingles long, node long, signature binary")


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.alias("text"))


def _chunk_keys(classes: DataFrame, chunks: int) -> DataFrame:
    """Keys of every class: each chunk with each of its places left out."""

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            places = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
            places = places.reshape(batch.num_rows, chunks, _CHUNK).astype(np.uint64)
            node = batch.column("node")
            for c in range(chunks):
                for left_out in range(_CHUNK):
                    key = np.full(batch.num_rows, c * _CHUNK + left_out + 1, dtype=np.uint64)
                    for k in range(_CHUNK):
                        if k != left_out:
                            key = mix(key) + places[:, c, k]
                    yield pa.RecordBatch.from_arrays([pa.array(mix(key).view(np.int64)), node], names=["key", "node"])

    return classes.select("node", "signature").mapInArrow(run, "key long, node long")


def _near_signatures(pairs: DataFrame, classes: DataFrame, most: int) -> DataFrame:
    """The pairs whose signatures differ in at most ``most`` places."""
    a = classes.select(F.col("node").alias("a"), F.col("signature").alias("sa"))
    b = classes.select(F.col("node").alias("b"), F.col("signature").alias("sb"))

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                sa, sb = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1)
                          for c in ("sa", "sb"))
                near = pa.array((sa != sb).sum(axis=1) <= most)
                yield batch.select(["a", "b"]).filter(near)

    return pairs.join(a, "a").join(b, "b").select("a", "b", "sa", "sb").mapInArrow(run, "a long, b long")


def linked_within(sets: list[np.ndarray], percent: float) -> np.ndarray:
    """For sets given as sorted arrays, the least index in each one's component of links.

    Two sets are linked if 100 times their intersection is at least ``percent`` times their union.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1  # other shingles are in no intersection
    row = np.repeat(np.arange(n), sizes.astype(np.int64))[shared]
    column = np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), dtype=np.float32 if sizes.max() < 1 << 24 else np.float64)
    step = max(64, _MATRIX_CELLS // n)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        low, high = np.searchsorted(column, [begin, begin + step])
        part = np.zeros((n, step), dtype=common.dtype)
        part[row[low:high], column[low:high] - begin] = 1
        common += part @ part.T
    linked = np.eye(n, dtype=bool)
    strips = [slice(k, k + step) for k in range(0, n, step)]
    for strip in strips:
        union = sizes[strip, None] + sizes[None, :] - common[strip]
        linked[strip] |= 100.0 * common[strip] >= percent * union
    del common
    label = np.arange(n)
    while True:
        least = np.concatenate([np.where(linked[strip], label, n).min(axis=1) for strip in strips])
        if (least == label).all():
            return label
        label = least


def _blocks(where: Column) -> Column:
    """Number of blocks that the rows of a group are cut into, by their shingles and by their number."""
    shingles_, sets = F.sum(F.when(where, F.col("n_shingles"))), F.count(F.when(where, 1))
    return F.ceil(F.greatest(F.coalesce(shingles_, F.lit(0)) / _BLOCK_SHINGLES, sets / _BLOCK_SETS)).cast("int")


def _block(of: Column | str) -> Column:
    return F.pmod(F.xxhash64("node"), of).cast("int")


def _shingles_of(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """``node``, ``component`` and ``shingles`` (sorted hashes, packed) of every member."""
    schema = pa.schema([("node", pa.int64()), ("component", pa.int64()), ("shingles", pa.binary())])

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        keys, begin = shingle_sets(Texts(batch.column("text")), width)
        return {"node": batch.column("node"), "component": batch.column("component"),
                "shingles": [keys[a:b].tobytes() for a, b in zip(begin, begin[1:])]}

    members = members.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "node", "component")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    texts = _keyed(docs).join(members, same).dropDuplicates(["doc_id", "text_key"])
    return texts.select("node", "component", "text").mapInArrow(per_batch(run, schema), "node long, component long, shingles binary")


def _compared(dealt: DataFrame, percent: float) -> DataFrame:
    """Links that join the sets with equal ``component``, ``i`` and ``j`` which are similar enough."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.select(["node", "shingles"]).combine_chunks()
        nodes = table.column("node").to_numpy()
        label = linked_within([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()], percent)
        hung = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": nodes[hung], "b": nodes[label[hung]]})

    return dealt.select("node", "shingles", "component", "i", "j").groupBy("component", "i", "j").applyInArrow(compare, "a long, b long")


def _verified_links(docs: DataFrame, members: DataFrame, width: int, percent: float) -> DataFrame:
    """Links that join all members of each candidate group whose full sets are similar enough.

    ``members`` has ``doc_id`` and ``text_key`` of one document per class, its ``node``, ``n_shingles`` and
    ``component``. No task holds more than two blocks, be they few long texts or many short ones.
    """
    sizes = members.groupBy("component").agg(_blocks(F.lit(True)).alias("blocks"), F.count(F.lit(1)).alias("members"))
    sets = stored(_shingles_of(docs, members, width).join(sizes, "component"), "shingle-sets")

    # Leaders go to every block. On average they have as many shingles as one block at most.
    leaders = F.least(F.lit(_LEADERS), F.ceil(F.col("members") / F.col("blocks")))
    leads = (F.col("blocks") > 1) & (F.pmod(F.xxhash64(F.lit(1), "node"), F.col("members")) < leaders)
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = sets.withColumn("i", F.explode(F.when(leads, everywhere).otherwise(F.array(_block("blocks"))))).withColumn("j", F.col("i"))
    links = stored(_compared(first, percent), "links")

    large = members.join(sizes.where("blocks > 1").select("component"), "component").select("component", "node", "n_shingles")
    clusters = connected_components(links).withColumnRenamed("component", "cluster")
    large = large.join(clusters, "node", "left").withColumn("cluster", F.coalesce("cluster", "node"))
    counts = large.groupBy("component", "cluster").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("component").agg(F.max(F.struct("n", "cluster"))["cluster"].alias("largest"), F.count(F.lit(1)).alias("k"))
    apart = large.join(largest.where("k > 1"), "component").withColumn("apart", F.col("cluster") != F.col("largest"))
    if apart.isEmpty():
        return links
    blocks = apart.groupBy("component").agg(_blocks(F.col("apart")).alias("apart_blocks"), _blocks(~F.col("apart")).alias("other_blocks"))
    placed = sets.select("node", "shingles").join(apart.select("node", "component", "apart"), "node").join(blocks, "component")
    own = F.when(F.col("apart"), _block("apart_blocks")).otherwise(F.col("apart_blocks") + _block("other_blocks"))
    met = F.col("apart_blocks") + F.when(F.col("apart"), F.col("other_blocks")).otherwise(0)
    dealt = placed.withColumn("own", own).withColumn("met", F.explode(F.sequence(F.lit(0), met - 1))).select(
        "node", "shingles", "component", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j"))
    return links.union(_compared(dealt, percent))


def near_duplicate_groups(docs: DataFrame, width: int = 5, similarity: float = 0.8, miss: float = 1e-5) -> DataFrame:
    """The group of every document: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id``, ``kept``.

    A document's set is its distinct shingles of ``width`` words, its whole sequence if it has fewer words.
    Documents are linked if their sets' intersection is at least ``similarity`` times their union; groups are
    what links connect. ``component_id`` is the least ``doc_id`` of the group and ``kept`` marks that document.
    Documents without words are linked with nothing. ``text_key`` is a hash of the text, which tells rows apart
    that share a ``doc_id``; fully repeated rows stay repeated. Documents without an id are kept only in groups
    that have none with one. An empty table gives no rows.
    """
    chunks = chunks_needed(similarity, miss)
    rows = stored(_sketches(docs, width, chunks * _CHUNK), "sketches")
    worded = rows.where("n_shingles > 0")
    classes = stored(worded.groupBy("node").agg(
        F.min(F.struct("doc_id", "text_key", "n_shingles", "signature")).alias("first")
    ).select("node", "first.*"), "classes")

    keys = _chunk_keys(classes, chunks)
    buckets = keys.groupBy("key").agg(F.min("node").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(keys.join(buckets, "key"), "shared-keys")
    small = shared.where(F.col("n") <= _SMALL_BUCKET)
    pairs = small.select("key", F.col("node").alias("a")).join(small.select("key", F.col("node").alias("b")), "key")
    pairs = pairs.where("a < b").select("a", "b").distinct()
    near = _near_signatures(pairs, classes, farthest(similarity, chunks * _CHUNK, miss))
    # In large buckets everything is one candidate group: that loses nothing and needs no pairs.
    large = shared.where(F.col("n") > _SMALL_BUCKET).select(F.col("node").alias("a"), F.col("least").alias("b"))
    groups = connected_components(near.union(large.distinct()))

    members = classes.drop("signature").join(groups, "node")
    links = _verified_links(docs, members, width, 100 * similarity)
    linked = connected_components(links)
    named = classes.select("node", "doc_id").join(linked, "node")
    least = named.groupBy("component").agg(F.min("doc_id").alias("group_id"))
    named = named.join(least, "component").select("node", "group_id")
    own = classes.select("node", F.col("doc_id").alias("class_id")).join(named, "node", "left").select(
        "node", F.coalesce("group_id", "class_id").alias("component_id"))
    found = rows.drop("signature").join(own, "node", "left")
    found = found.withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return found.select("doc_id", "text_key", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_representatives(docs: DataFrame, width: int = 5, similarity: float = 0.8, miss: float = 1e-5) -> DataFrame:
    """``docs`` with one document of each group of near duplicates; repeated rows stay once.

    Documents without words are no duplicates of each other and all stay.
    """
    groups = near_duplicate_groups(docs, width, similarity, miss).where("kept")
    kept = groups.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"))  # so that no column of docs meets one of ours
    text_key = F.xxhash64(F.coalesce(F.col("row.text"), F.lit("")))
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (text_key == F.col("_key"))
    return rows.join(kept, same).dropDuplicates(["_id", "_key"]).select("row.*")
