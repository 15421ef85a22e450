"""Misspelt titles and versions in force, each against comparing everything with everything."""

from __future__ import annotations

import datetime as dt
import random

from lakekit.operators.asof import join_as_of
from lakekit.plans.titles import misspelt_title_links


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_titles_equal_comparing_all_pairs(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abé ") for _ in range(rng.randint(0, 14)))
    credited = [word() for _ in range(150)] + ["The Film", "the film", "THE FILM ", "x", "", None]
    titles = ["the  film", " The film", "X", "", None, *credited[:5]]
    for title in credited[:150]:
        changed = list(title)
        for _ in range(rng.randint(1, 3)):
            at = rng.randint(0, len(changed))
            changed[at : at + rng.randint(0, 1)] = rng.choice(["", "é", "B"])
        titles.append("".join(changed))
    expected = set()
    for title in {t for t in titles if t is not None} - set(credited):
        a = title.strip().lower()
        near = {c: edits(a, c.strip().lower()) for c in credited if c is not None}
        near = {c: d for c, d in near.items() if d <= min(2, len(a) / 5)}
        expected |= {(title, c, d) for c, d in near.items() if d == min(near.values())}
    got = misspelt_title_links(spark.createDataFrame([(t,) for t in titles], "title string"),
                               spark.createDataFrame([(c,) for c in credited * 2], "credited_title string")).collect()
    assert len(got) == len(expected) > 50 and {tuple(r) for r in got} == expected


def test_versions_in_force_equal_a_search_in_all(spark):
    rng = random.Random(3)
    moment = lambda: dt.datetime(2025, 1, 25) + dt.timedelta(hours=rng.randint(0, 24 * 40))
    versions = sorted({moment() for _ in range(25)})
    rows = [(i, moment()) for i in range(200)] + [(200, versions[3]), (201, dt.datetime(2024, 1, 1)), (202, None)]
    got = join_as_of(spark.createDataFrame(rows, "id int, at timestamp"),
                     spark.createDataFrame([(v, str(v)) for v in versions], "since timestamp, name string"), "at", "since").collect()
    assert len(got) == len(rows)
    for row in got:
        earlier = [v for v in versions if row["at"] and v <= row["at"]]
        assert (row["version"] and row["version"]["since"]) == (earlier[-1] if earlier else None)


def test_without_versions_none_is_in_force(spark):
    rows = spark.createDataFrame([(1, dt.datetime(2025, 1, 1))], "id int, at timestamp")
    none = spark.createDataFrame([], "since timestamp, name string")
    assert [tuple(r) for r in join_as_of(rows, none, "at", "since").collect()] == [(1, dt.datetime(2025, 1, 1), None)]
    assert join_as_of(rows.where("false"), none, "at", "since").collect() == []
