"""SimHash groups against comparing every pair of fingerprints."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from lakekit.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string, component string, variant string"


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: long ones that differ in single words, copies and odd ones."""
    rng = random.Random(3)
    words = [f"W{k}ö" for k in range(400)]
    out = []
    for _ in range(12):
        base = rng.choices(words, k=600)
        for _ in range(5):
            changed = list(base)
            changed[rng.randrange(600)] = "other"
            out.append(rng.choice([" ", "\n", "\t "]).join(changed))
    return [*out, out[0], out[7].upper(), None, "", " \n", "one", "ONE", "one two", "a　b c", "x" * 5_000]


def test_groups_equal_comparing_all_pairs(spark, texts):
    rows = [(3 * i, t, "a", "b", "c") for i, t in enumerate(texts)]
    got = simhash.simhash_groups(spark.createDataFrame(rows + rows[:2], SCHEMA).repartition(3)).collect()
    assert len(got) == len(rows) + 2
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == prints
    groups = plain_groups(prints)
    assert {r["doc_id"]: r["component_id"] for r in got} == groups
    assert 3 < len(set(groups.values())) < len(rows) - 3


def test_fingerprint_does_not_depend_on_pieces(monkeypatch, texts):
    monkeypatch.setattr(simhash, "_PIECE_BYTES", 7)
    assert [simhash.fingerprint(t or "") for t in texts] == [plain_fingerprint(t) for t in texts]


def test_fingerprints_meet_in_the_middle(spark):
    rng = random.Random(5)
    near = [0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(20))]
    for value in list(near):
        for bits in (1, 2, 3, 4, 5):
            near.append(value % 2**64 ^ sum(1 << b for b in rng.sample(range(64), bits)))
    near = [v - 2**64 if v >= 2**63 else v for v in near]
    for radius in (1, 2):
        links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in near], "fingerprint long"), radius).collect()
        linked = {frozenset((r["a"], r["b"])) for r in links}
        apart = lambda a, b: (a % 2**64 ^ b % 2**64).bit_count()
        assert all(apart(*pair) <= 2 * radius for pair in linked)
        for value in near[:22]:  # each one and its neighbours are connected through the links
            reached, todo = {value}, [value]
            while todo:
                at = todo.pop()
                for pair in linked:
                    if at in pair and not pair <= reached:
                        reached |= pair
                        todo += pair - {at}
            assert {v for v in near if apart(v, value) <= 2 * radius} <= reached


def test_no_documents_give_no_groups(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_documents_without_an_id_are_grouped(spark):
    rows = [(None, "a b c d"), (4, "a b c d"), (None, "something else"), (None, None)]
    got = simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in got) == [
        ("4", "4"), ("None", "4"), ("None", "None"), ("None", "None")]
