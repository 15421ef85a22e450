"""Likelihood of documents: order and company of words count, and all probabilities of a place add up to one."""

from __future__ import annotations

import collections
import random

import numpy as np
import pyarrow as pa
import pytest
import regex

from lakekit.llm import pseudo_likelihood

SCHEMA = "doc_id long, text string, row string, words string, place string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def two_tongues(seed: int, documents: int) -> list[str]:
    """Made-up texts in two languages whose words are equally frequent and never meet."""
    rng = random.Random(seed)
    tongues = [[a + b for a in first for b in second] for first, second in (
        (("ka", "lo", "mi", "re", "tu"), ("nan", "ost", "ir", "em", "ul")), (("schw", "gr", "pf", "zw", "kn"), ("eck", "and", "ung", "orf", "itz")))]
    return [" ".join(rng.choice(tongues[i % 2]) + rng.choice(["", "", "s"]) for _ in range(rng.randint(50, 150))) for i in range(documents)]


def test_places_follow_counts_then_code_points(spark):
    texts = ["b B a; c_c", "Zug ä 漢 😀", None, "", "a 7 a"]
    want = collections.Counter(w for t in texts for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", (t or "").lower()))
    rows = pseudo_likelihood.number_words(table(spark, texts)).orderBy("place").collect()
    assert [(r["word"], r["n"], r["place"]) for r in rows] == [
        (w, want[w], i) for i, w in enumerate(sorted(want, key=lambda w: (-want[w], w)))]


def test_learned_order_beats_shuffled_words(spark):
    rng = random.Random(4)
    phrases = ["the cat sat on a mat", "rain falls over green hills", "she wrote him a long letter"]
    texts = [" ".join(rng.choice(phrases) for _ in range(60)) for _ in range(60)]
    mixed = [" ".join(rng.sample(t.split(), len(t.split()))) for t in texts[:6]]
    rows = pseudo_likelihood.score_documents(table(spark, texts + mixed)).toPandas().set_index("doc_id")["score"].sort_index()
    assert rows[:60].min() > rows[60:].max() + 0.5


@pytest.mark.parametrize("listed", [1 << 16, 40])
def test_wrong_words_of_like_frequency_lower_the_score(spark, monkeypatch, listed):
    """Also where most words are not on the list and take their class from the table of all words."""
    monkeypatch.setattr(pseudo_likelihood, "LISTED", listed)
    texts = two_tongues(3, 200)
    rows = pseudo_likelihood.score_documents(table(spark, texts + texts[:3])).toPandas().set_index("doc_id").sort_index()
    assert (rows["score"] > rows["altered_score"]).mean() >= 0.9
    counts = collections.Counter(w for t in texts for w in t.split())
    total = sum(counts.values())
    plain = sum(n * np.log(n / total) for n in counts.values()) / total
    assert rows["log_likelihood"].sum() / rows["words"].sum() > plain + 0.3
    assert rows["score"][:3].tolist() == rows["score"][200:].tolist()
    assert rows["words"].tolist() == [len(t.split()) for t in texts + texts[:3]]


@pytest.mark.parametrize("listed", [1 << 16, 20])
def test_exchanged_words(spark, monkeypatch, listed):
    """Every fifth word gives way to its partner, and shares of a class add up to one."""
    monkeypatch.setattr(pseudo_likelihood, "LISTED", listed)
    texts = [*two_tongues(5, 20), "only", None, "", " ... "]
    docs = table(spark, texts)
    numbered = pseudo_likelihood.number_words(docs)
    order = [r["word"] for r in numbered.orderBy("place").collect()]
    top = numbered.where(f"place < {listed}").toPandas().sort_values("place")
    places = pseudo_likelihood.as_places(docs, pa.array(top["word"], pa.string()))
    classes = pseudo_likelihood.make_classes(places, pa.array(top["word"], pa.string()), top["n"].to_numpy(float))
    words, _ = pseudo_likelihood.with_classes(numbered, classes)
    known = {r["word"]: (r["class"], r["share"]) for r in words.collect()}
    of_class = collections.Counter()
    for number, share in known.values():
        of_class[number] += np.exp(share / pseudo_likelihood._ONE)
    assert list(of_class.values()) == pytest.approx([1.0] * len(of_class))
    partner = {w: order[i ^ 1] if i ^ 1 < len(order) else w for i, w in enumerate(order)}
    for row in pseudo_likelihood.as_classes(places, words, len(top)).collect():
        own = (texts[row["doc_id"]] or "").replace(".", "").split()
        new = [partner[w] if i % 5 == 4 else w for i, w in enumerate(own)]
        for text, coded, share in ((own, row["classes"], row["share"]), (new, row["altered"], row["altered_share"])):
            assert list(coded) == [known[w][0] for w in text] and share == sum(known[w][1] for w in text)


def test_odd_documents(spark):
    texts = [None, "", " \n", "word", "word", "x" * 50_000, "many words " * 100_000, None]
    rows = {r["doc_id"]: r for r in pseudo_likelihood.score_documents(table(spark, texts)).collect()}
    assert len(rows) == len(texts) and rows[3]["score"] == rows[4]["score"] < 0
    assert all(rows[i]["words"] == 0 and rows[i]["score"] is None and rows[i]["log_likelihood"] == 0 for i in (0, 1, 2, 7))
    for nothing in ([None, ""], []):
        assert pseudo_likelihood.score_documents(table(spark, nothing)).count() == len(nothing)
