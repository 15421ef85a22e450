"""Fetch a paged API of film feeds and land every answer as a dated JSON file in the RAW zone.

The first page of a feed says how many there are; executors then fetch the pages side by side and write each to
``RAW/TMDB/JSON/{y}/{m}/{d}/{resource}_{page}.json``, indented and with non-ASCII text kept. A feed is landed whole or
not at all: an HTTP error, or a first page that gives no number of pages, fails the job.

Requests go through a :class:`urllib.request.OpenerDirector`. It is built in each process by a function that callers
can replace, for example to add a proxy or to answer from recorded pages.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.sources.fs import filesystem, qualified
from lakekit.sources.landing import put_file
from lakekit.sources.sinks import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Resource(NamedTuple):
    """What to fetch: the name under which it lands, its path below the API's address, and its query."""

    name: str
    path: str
    query: str
    paged: bool


RESOURCES = (
    Resource("filmes_populares", "movie/popular", "language=en-US", True),
    Resource("filmes_em_cartaz", "movie/now_playing", "language=en-US", True),
    Resource("lista_de_generos", "genre/movie/list", "language=en", False),
)

_PASSING_ERRORS = (429, 500, 502, 503, 504)


class Api(NamedTuple):
    """Where and how to ask; ``token`` is sent as a bearer token with each request."""

    url: str
    token: str
    opener: Callable[[], urllib.request.OpenerDirector] = urllib.request.build_opener
    attempts: int = 3
    wait: float = 1.0
    timeout: float = 30.0

    def query(self, resource: Resource, page: int) -> str:
        return f"{resource.query}&page={page}" if resource.paged else resource.query

    def fetch(self, opener: urllib.request.OpenerDirector, resource: Resource, page: int) -> str:
        """The body of one answer. Errors that may pass are tried again, others raised at once."""
        request = urllib.request.Request(
            f"{self.url.rstrip('/')}/{resource.path}?{self.query(resource, page)}",
            headers={"Authorization": f"Bearer {self.token}", "Accept": "application/json"})
        for attempt in range(1, self.attempts + 1):
            try:
                with opener.open(request, timeout=self.timeout) as answer:
                    return answer.read().decode("utf-8")
            except urllib.error.URLError as error:
                passing = not isinstance(error, urllib.error.HTTPError) or error.code in _PASSING_ERRORS
                if attempt == self.attempts or not passing:
                    raise OSError(f"{resource.name}, page {page}: {error}") from error
                time.sleep(self.wait * attempt)
        raise ValueError("attempts must be at least 1")


def page_count(resource: Resource, body: str) -> int:
    """The number of pages that a feed's first page gives."""
    try:
        count = json.loads(body)["total_pages"]
    except (ValueError, TypeError, KeyError):
        count = None
    if not isinstance(count, int) or isinstance(count, bool) or count < 0:
        raise ValueError(f"page 1 of {resource.name} does not say how many pages there are")
    return count


def indented(body: str) -> bytes:
    """The same JSON document with an indent of four and its text as it is."""
    document = json.loads(body)
    try:
        return json.dumps(document, indent=4, ensure_ascii=False).encode("utf-8")
    except UnicodeEncodeError:  # half a surrogate pair, which only an escape can express
        return json.dumps(document, indent=4).encode("utf-8")


def ingest_resource(spark: SparkSession, api: Api, resource: Resource, root: str, day: dt.date, pages_per_task: int = 20) -> DataFrame:
    """Land all pages of one resource; a row per file: ``target`` (relative to ``root``), ``resource``, ``page``, ``query``."""
    count = page_count(resource, api.fetch(api.opener(), resource, 1)) if resource.paged else 1
    root = qualified(spark, root)
    folder = f"RAW/TMDB/JSON/{day.year}/{day.month}/{day.day}"

    def land(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = api.opener()
        store, base = filesystem(root)
        for batch in batches:
            pages = batch.column(0).to_pylist()
            targets = [f"{folder}/{resource.name}_{page}.json" for page in pages]
            for page, target in zip(pages, targets):
                put_file(store, base, target, [indented(api.fetch(opener, resource, page))])
            yield pa.RecordBatch.from_pydict({
                "target": targets, "resource": [resource.name] * len(pages), "page": pa.array(pages, pa.int32()),
                "query": [api.query(resource, page) for page in pages]})

    pages = spark.range(1, count + 1, numPartitions=max(1, -(-count // pages_per_task)))
    return stored(pages.mapInArrow(land, "target string, resource string, page int, query string"), "landed-pages")


def ingest_feeds(spark: SparkSession, api: Api, root: str, day: dt.date) -> DataFrame:
    """Land both film feeds and the genre list; a row per file with ``item_ids``, the ids that it lists in order."""
    landed = None
    for resource in RESOURCES:
        files = ingest_resource(spark, api, resource, root, day)
        landed = files if landed is None else landed.unionByName(files)
    items = "array<struct<id: int>>"
    folder = f"{root.rstrip('/')}/RAW/TMDB/JSON/{day.year}/{day.month}/{day.day}"
    written = spark.read.schema(f"results {items}, genres {items}").option("multiLine", True).json(folder).select(
        F.regexp_extract("_metadata.file_path", r"RAW/TMDB/JSON/[^?]*$", 0).alias("target"),
        F.coalesce("results.id", "genres.id").alias("item_ids"))
    return landed.join(written, "target", "left").select("target", "resource", "page", "query", "item_ids")
