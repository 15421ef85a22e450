"""A Spark data source for a paged feed API: ``spark.read.format("paged_feed")``.

The feed answers one page per request and reports ``total_pages`` in every page. The source fetches page 1
while planning to learn the page count, stops at ``max_pages`` if that is given, and splits pages 1..N into input
partitions of ``pages_per_partition`` consecutive pages, so fetching runs on the executors and concurrency is
bounded by the number of partitions. Page 1's body travels inside its partition and is not fetched twice.
Each request is retried ``retries`` times; a page that keeps failing fails the read.

Rows have the shape of the raw response log: ``resource``, ``page``, ``requested_at``, ``status`` and
``body``, so they feed :func:`lakekit.sources.landing.land_feed_pages` directly.

Fetchers are pluggable through the ``fetcher`` option:

* ``files`` (default): reads ``{root}/{resource}_{page}.json`` -- pages already landed, for replays and tests;
* ``http``: GETs ``{base_url}?page=N`` with a bearer token read from the environment variable named by
  ``token_env``, so the token never appears in options, plans or logs.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import time
import urllib.request
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Functions of this module run inside Python workers; ship them by value so executors need no copy of the
# package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "resource string, page int, requested_at timestamp, status int, body string"


def _files_fetch(options: dict, page: int) -> tuple[int, str]:
    path = os.path.join(options["root"], f"{options['resource']}_{page}.json")
    with open(path, encoding="utf-8") as f:
        return 200, f.read()


def _http_fetch(options: dict, page: int) -> tuple[int, str]:
    token = os.environ.get(options.get("token_env", ""), "")
    url = options["base_url"]
    request = urllib.request.Request(f"{url}{'&' if '?' in url else '?'}page={page}")
    if token:
        request.add_header("Authorization", f"Bearer {token}")
    with urllib.request.urlopen(request, timeout=float(options.get("timeout", "30"))) as response:
        return response.status, response.read().decode("utf-8")


FETCHERS = {"files": _files_fetch, "http": _http_fetch}


def fetch_page(options: dict, page: int) -> tuple[int, str, dt.datetime]:
    """Fetch one page with bounded retries; raise after the last failure."""
    fetch = FETCHERS[options.get("fetcher", "files")]
    attempts = int(options.get("retries", "2")) + 1
    for attempt in range(attempts):
        try:
            requested = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            status, body = fetch(options, page)
            if status == 200:
                return status, body, requested
            error = RuntimeError(f"page {page} of {options.get('resource')} answered {status}")
        except Exception as exc:  # retried, then raised
            error = exc
        if attempt + 1 < attempts:
            time.sleep(float(options.get("backoff", "0.5")) * (attempt + 1))
    raise RuntimeError(f"page {page} of {options.get('resource')} failed after {attempts} attempts") from error


@dataclass
class PageRange(InputPartition):
    first: int
    last: int
    first_body: tuple | None = None


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        status, body, requested = fetch_page(self.options, 1)
        last = 1 if self.options.get("single_page", "false").lower() == "true" else self.page_count(body)
        if "max_pages" in self.options:
            last = min(last, int(self.options["max_pages"]))
        size = max(1, int(self.options.get("pages_per_partition", "20")))
        ranges = []
        for start in range(1, last + 1, size):
            first_body = (status, body, requested) if start == 1 else None
            ranges.append(PageRange(start, min(last, start + size - 1), first_body))
        return ranges

    def page_count(self, body: str) -> int:
        """The number of pages that the first one reports; without it the feed's length is unknown."""
        try:
            return max(1, int(json.loads(body)["total_pages"]))
        except (ValueError, TypeError, KeyError) as error:
            raise ValueError(f"page 1 of {self.options.get('resource')} does not say how many pages there are") from error

    def read(self, partition: PageRange):
        resource = self.options.get("resource")
        for page in range(partition.first, partition.last + 1):
            if page == 1 and partition.first_body is not None:
                status, body, requested = partition.first_body
            else:
                status, body, requested = fetch_page(self.options, page)
            yield resource, page, requested, status, body


class PagedFeedSource(DataSource):
    """``spark.read.format("paged_feed").option("resource", ...).option("root", ...).load()``."""

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return PagedFeedReader(dict(self.options))


def register(spark) -> None:
    """Make ``format("paged_feed")`` available in ``spark``."""
    spark.dataSource.register(PagedFeedSource)
