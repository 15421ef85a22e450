"""Merkle trees and proofs against trees built by a plain loop."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lakekit.llm import merkle

SCHEMA = "id long, source string, text string, root string, _at string, _row string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes: list[str], fanout: int) -> str:
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0]


def plain_leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize(("fanout", "block_levels"), [(3, 1), (2, 3), (3, 8)])
def test_roots_and_proofs_equal_a_plain_tree(spark, fanout, block_levels):
    rng = random.Random(fanout * block_levels)
    sizes = {None: 1, "": 2, "a": 3, "é": 4, "b": 10, "hot": 200, "z": 28}
    rows = [(rng.getrandbits(40), s, rng.choice([None, "", "x\ny", "ü" * 9]), "r", "at", "row") for s, n in sizes.items() for _ in range(n)]
    rows += [rows[-1], (None, "b", "no id", "r", "at", "row")]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("leaf", merkle.digest_of(F.col("id"), F.col("source"), F.col("text")))
    proven = merkle.with_proofs(df, "source", "id", "leaf", fanout, block_levels)
    got = proven.withColumns({"folded": merkle.fold("leaf", "proof"), "siblings": merkle.siblings("proof")}).collect()
    assert len(got) == len(rows)

    groups = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0)) for s in sizes}
    subroots = {s: plain_root([plain_leaf(*r[:3]) for r in members], fanout) for s, members in groups.items()}
    ordered = sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))
    root = plain_root([subroots[s] for s in ordered], fanout)
    for r in got:
        assert r["leaf"] == plain_leaf(r["id"], r["source"], r["text"])
        assert (r["subroot"], r["root"], r["folded"], r["_at"], r["_row"]) == (subroots[r["source"]], root, root, "at", "row")
        depth = merkle.levels_above(len(groups[r["source"]]), fanout) + merkle.levels_above(len(groups), fanout)
        assert len(r["proof"]) == depth and len(r["siblings"]) <= 64 * (fanout - 1) * depth


def test_a_changed_leaf_leads_to_another_root(spark):
    rows = spark.range(30).select("id", F.lit("s").alias("source"), merkle.digest_of(F.col("id")).alias("leaf"))
    proven = merkle.with_proofs(rows, "source", "id", "leaf", block_levels=2).withColumn("changed", merkle.digest_of(F.col("id") + 1))
    assert proven.where(merkle.fold("changed", "proof") == F.col("root")).count() == 0


def test_no_rows_give_no_proofs(spark):
    rows = spark.createDataFrame([], SCHEMA)
    assert merkle.with_proofs(rows.withColumn("leaf", F.lit("0")), "source", "id", "leaf").collect() == []
