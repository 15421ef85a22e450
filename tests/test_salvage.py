"""Films recovered from damaged pages, and the formats that an API has sent."""

from __future__ import annotations

import datetime as dt
import json

from lakekit.sources import drift, salvage

WHEN = dt.datetime(2025, 9, 1, 12)
RESPONSE = "resource string, page int, requested_at timestamp, status int, body string"


def test_a_page_cut_anywhere_gives_the_elements_before_the_cut():
    films = [{"id": 1, "title": 'A "quoted] }, name', "genre_ids": [1, 2]}, 7, {"id": 2, "x": {"y": [None, -1.5e3]}}, {}, {"id": 3}]
    body = json.dumps({"page": 1, "dates": {"results": [{"id": 9}]}, "results": films, "total_pages": 2}, indent=1)
    ends, at = [], body.index('"results": [', body.index("}")) + 12
    for film in films:
        begin = at + len(body[at:]) - len(body[at:].lstrip(" \n,"))
        _, at = json.JSONDecoder().raw_decode(body, begin)
        ends.append(at)
    for cut in range(len(body) + 1):
        found = [(p, json.loads(t)) for p, t in salvage.complete_elements(body[:cut])]
        assert found == [(i, f) for i, f in enumerate(films) if isinstance(f, dict) and ends[i] <= cut]


def test_damage_ends_what_can_be_recovered():
    recovered = lambda body: [p for p, _ in salvage.complete_elements(body)]
    assert recovered('{"results": [{"id": 1}, {"id": 2} {"id": 3}]}') == [0, 1]
    assert recovered('{"results": [{"id": 1}, {"id": NaN}, {"id": 3}]}') == [0]
    assert recovered('{"results": [{"id": 1}]} and more') == [0]
    for body in ("", "[1]", "{", '{"page" 1, "results": [{"id": 1}]}', '{"results": {"id": 1}}', '{"results": []', "[" * 5000):
        assert recovered(body) == []


def test_films_are_typed_and_lost_pages_set_aside(spark):
    cut = '{"results": [{"id": 5, "title": "Ação", "vote_average": 7.5}, {"id"'
    rows = [("filmes_populares", 1, WHEN, 200, cut)] * 2 + [
        ("filmes_em_cartaz", 2, WHEN, 200, '{"results": ['), ("lista_de_generos", 1, WHEN, 200, cut),
        ("filmes_populares", 3, WHEN, 200, '{"results": [{"id": 6}]}'), ("filmes_populares", 4, WHEN, 401, cut)]
    films, lost = salvage.salvage_pages(spark.createDataFrame(rows, RESPONSE))
    assert [(r["page"], r["position"], r["id"], r["title"], r["vote_average"], r["adult"]) for r in films.collect()] == [
        (1, 0, 5, "Ação", 7.5, None)]
    assert [(r["resource"], r["page"]) for r in lost.collect()] == [("filmes_em_cartaz", 2)]


def test_paths_and_types_of_responses(spark):
    later = WHEN + dt.timedelta(days=1)
    rows = [("a", 1, WHEN, 200, '{"x": [1, {"Y": null}], "e": []}')] * 2 + [
        ("a", 1, later, 200, '{"x": [2.5, true]}'), ("a", 2, later, 200, '{"x": "cut'), ("b", 1, WHEN, 200, "{}")]
    got = {tuple(r)[1:] for r in drift.response_schema_drift(spark.createDataFrame(rows, RESPONSE)).collect()}
    assert got == {
        ("x", "array", 2, WHEN, later), ("x[]", "number", 2, WHEN, later), ("x[]", "object", 1, WHEN, WHEN),
        ("x[]", "boolean", 1, later, later), ("x[].Y", "null", 1, WHEN, WHEN), ("e", "array", 1, WHEN, WHEN)}
