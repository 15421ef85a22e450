"""The naive Bayes genre model against a plain-Python computation and on separable made-up overviews."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from lakekit.plans import classifier

# Made-up overviews and genre labels for the test.
DOCS = [
    (1, "A haunted house, a ghost and a scream.", [27]),
    (2, "Two lovers meet again; love wins.", [10749, 18]),
    (3, "The ghost of love haunts the house", [27, 10749]),
    (4, "A family drama about a lost brother.", [18]),
    (5, "", [18]),
    (6, None, [35]),
    (7, "Scream! Scream! Ghost!", [27]),
]


def _docs(spark, rows):
    return spark.createDataFrame(rows, "id int, overview string, labels array<int>")


def _brute_scores(train_rows, test_rows, alpha=1.0):
    def toks(t):
        return [w for w in re.split(r"[^\w]+|_", (t or "").lower()) if w]

    n_w, n_gw, genres = Counter(), Counter(), Counter()
    for _, text, labels in train_rows:
        for g in labels:
            genres[g] += 1
        for w in toks(text):
            n_w[w] += 1
            for g in labels:
                n_gw[(g, w)] += 1
    n, v, docs = sum(n_w.values()), len(n_w), len(train_rows)
    out = {}
    for fid, text, _ in test_rows:
        tf = Counter(w for w in toks(text) if w in n_w)
        for g in genres:
            n_g = sum(c for (gg, _), c in n_gw.items() if gg == g)
            score = math.log(genres[g] + 1) - math.log(docs - genres[g] + 1)
            for w, c in tf.items():
                inside = (n_gw[(g, w)] + alpha) / (n_g + alpha * v)
                outside = (n_w[w] - n_gw[(g, w)] + alpha) / (n - n_g + alpha * v)
                score += c * (math.log(inside) - math.log(outside))
            out[(fid, g)] = score
    return out


def test_scores_match_plain_python(spark):
    train_rows, test_rows = DOCS[:5], DOCS
    model = classifier.train(_docs(spark, train_rows))
    got = {(r.id, r.genre_id): r.score for r in classifier.genre_scores(model, _docs(spark, test_rows)).collect()}
    want = _brute_scores(train_rows, test_rows)
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-9), k


def test_held_out_accuracy_on_separable_text(spark):
    rng = random.Random(7)
    vocab = {28: ["chase", "explosion", "fight", "car"], 10749: ["kiss", "wedding", "heart", "letter"],
             27: ["ghost", "blood", "scream", "curse"]}
    filler = ["the", "a", "of", "city", "night", "friend"]
    rows = []
    for i in range(600):
        g = rng.choice(list(vocab))
        words = [rng.choice(vocab[g]) for _ in range(4)] + [rng.choice(filler) for _ in range(6)]
        rng.shuffle(words)
        rows.append((i, " ".join(words), [g]))
    docs = _docs(spark, rows)
    test = classifier.held_out(F.col("id"))
    model = classifier.train(docs.where(~test))
    lookup = spark.createDataFrame([(28, "Action"), (10749, "Romance"), (27, "Horror")], "genre_id int, genre_name string")
    report = {r.genre_name: r for r in classifier.evaluate(model, docs.where(test), lookup).collect()}
    assert set(report) == {"Action", "Romance", "Horror"}
    for r in report.values():
        assert r.test_films > 0 and r.f1 is not None and r.f1 > 0.9
