"""Fetching pages through openers that answer within the process, from made-up answers."""

from __future__ import annotations

import datetime as dt
import email.message
import functools
import io
import json
import sys
import urllib.request
import urllib.response

import pytest
from pyspark import cloudpickle

from lakekit.sources import ingest

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Answers(urllib.request.BaseHandler):
    def __init__(self, pages: dict):
        self.pages, self.asked = pages, 0

    def made_open(self, request):
        self.asked += 1
        assert request.get_header("Authorization") == "Bearer t"
        status, body = self.pages.get(request.full_url.split("?")[1], (404, ""))
        if isinstance(status, list):
            status = status.pop(0)
        answer = urllib.response.addinfourl(io.BytesIO(body.encode()), email.message.Message(), request.full_url, status)
        return answer if status == 200 else self.parent.error("http", request, answer, status, "", answer.headers)


def opener_for(pages):
    return urllib.request.build_opener(Answers(pages))


def api(pages):
    return ingest.Api("made://api", "t", functools.partial(opener_for, pages), wait=0)


FEED = ingest.Resource("feed", "feed", "l=en", True)


def test_pages_land_indented_with_their_text(spark, workdir):
    page = lambda n: json.dumps({"page": n, "total_pages": 3, "results": [{"id": n, "title": "Ação"}], "odd": "\ud800" if n == 3 else ""})
    pages = {f"l=en&page={n}": (200, page(n)) for n in (1, 2, 3)}
    landed = ingest.ingest_resource(spark, api(pages), FEED, workdir, dt.date(2025, 1, 2), pages_per_task=2).collect()
    assert sorted(r["target"] for r in landed) == [f"RAW/TMDB/JSON/2025/1/2/feed_{n}.json" for n in (1, 2, 3)]
    for r in landed:
        text = open(f"{workdir}/{r['target']}", encoding="utf-8").read()
        assert json.loads(text) == json.loads(page(r["page"])) and text.startswith('{\n    "page"')
        assert ("Ação" in text) == (r["page"] != 3)


def test_a_failing_page_fails_the_job(spark, workdir):
    with pytest.raises(Exception, match="page 2"):
        ingest.ingest_resource(spark, api({"l=en&page=1": (200, '{"total_pages": 2}')}), FEED, workdir, dt.date(2025, 1, 2))


@pytest.mark.parametrize("body", ['{"results": []}', '{"total_pages": null}', '{"total_pages": "3"}', "[]", ""])
def test_a_feed_of_unknown_length_is_refused(spark, workdir, body):
    with pytest.raises(ValueError, match="how many pages"):
        ingest.ingest_resource(spark, api({"l=en&page=1": (200, body)}), FEED, workdir, dt.date(2025, 1, 2))


def test_only_passing_errors_are_tried_again():
    opener = opener_for({"l=en&page=1": ([503, 429, 200], "ok")})
    assert ingest.Api("made://api", "t", wait=0).fetch(opener, FEED, 1) == "ok"
    refused = opener_for({"l=en&page=1": ([401, 200], "ok")})
    with pytest.raises(OSError, match="401"):
        ingest.Api("made://api", "t", wait=0).fetch(refused, FEED, 1)
