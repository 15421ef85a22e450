"""Validate the raw response log of the paged API and read its clean pages.

Every logged response is judged alone: ``status`` when the HTTP status is not 200, else ``empty`` for an empty
or blank body, else ``malformed`` when the body is not exactly one complete JSON object (truncated text, a
trailing remainder or a non-object document). Clean responses are read with the declared page schema.

Strict JSON validation is the one check Spark's JSON functions do not make (they accept a complete object
followed by anything), so it runs as a small Arrow-batched pandas UDF around the standard JSON decoder.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit import schemas
from lakekit.functions.typing import utc_day

# Functions of this module run inside Python workers; ship them by value so executors need no copy of the
# package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reject_constant(name: str):
    raise ValueError(name)


def _is_object(text: str | None) -> bool:
    if text is None:
        return False
    try:
        return isinstance(json.loads(text, parse_constant=_reject_constant), dict)
    except (ValueError, RecursionError):  # a body nested too deeply to read is as useless as a broken one
        return False


@F.pandas_udf(T.BooleanType())
def is_json_object(bodies: pd.Series) -> pd.Series:
    """True when the text is exactly one complete JSON object (surrounding white space allowed)."""
    return bodies.map(_is_object).astype(bool)


def with_reason(responses: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a clean response, else ``status``, ``empty`` or ``malformed``."""
    body = F.col("body")
    reason = (
        F.when(F.col("status") != 200, "status")
        .when(body.isNull() | (F.trim(F.regexp_replace(body, r"\s", " ")) == ""), "empty")
        .when(~is_json_object(body), "malformed")
    )
    return responses.withColumn("reason", reason)


def reject_corrupt_responses(responses: DataFrame) -> DataFrame:
    """The quarantined responses with their reason; repeated log rows are rejected once each."""
    return with_reason(responses).where(F.col("reason").isNotNull()).select(
        "resource", "page", "requested_at", "status", "reason"
    )


def pages_to_refetch(responses: DataFrame) -> DataFrame:
    """Pages that a day still lacks: every response of that day was rejected.

    One row per ``resource``, ``page`` and ``request_date`` (UTC), with the number of distinct request times as
    ``attempts``, the last of them and the ``reason`` for which its response was rejected.
    """
    judged = with_reason(responses).withColumn("request_date", utc_day("requested_at"))
    page = ["resource", "page", "request_date"]
    # Responses logged for one time count once; the least reason stands for them.
    requests = judged.groupBy(*page, "requested_at").agg(
        F.min("reason").alias("reason"), F.count_if(F.col("reason").isNull()).alias("clean"))
    return requests.groupBy(*page).agg(
        F.count("requested_at").alias("attempts"), F.max("requested_at").alias("last_requested_at"),
        F.coalesce(F.max_by("reason", "requested_at"), F.min("reason")).alias("reason"), F.sum("clean").alias("clean"),
    ).where("clean = 0").drop("clean")


def clean_responses(responses: DataFrame) -> DataFrame:
    """Responses with status 200 whose body is one complete JSON object."""
    return with_reason(responses).where(F.col("reason").isNull()).drop("reason")


def scan_responses(responses: DataFrame) -> DataFrame:
    """Clean response bodies read with the declared page schema, one row per clean response.

    Undeclared fields are ignored; a declared field that is absent or of another JSON type reads as NULL.
    """
    return parse_clean_pages(clean_responses(responses))


def parse_clean_pages(clean: DataFrame) -> DataFrame:
    """Already validated response bodies read with the declared page schema (see :func:`scan_responses`)."""
    elements = F.from_json("body", "results array<string>")["results"]  # elements of any type count
    parsed = clean.select("resource", "requested_at", F.from_json("body", schemas.PAGE).alias("p"),
                          F.array_size(elements).alias("results_count"))
    return parsed.select(
        "resource", "requested_at",
        F.col("p.page").alias("page"),
        F.col("p.total_pages").alias("total_pages"),
        F.col("p.total_results").alias("total_results"),
        "results_count",
    )


def scan_page_files(spark, path: str, prefix: str | None = None, schema=schemas.PAGE):
    """Read landed page files whole, split into parsed clean pages and quarantined files.

    Returns ``(pages, rejected)``: ``pages`` has the declared page fields plus ``source_file`` and
    ``fetched_at``; ``rejected`` has ``source_file`` and ``reason`` (``empty`` or ``malformed``) for files that
    are not exactly one complete JSON object, such as a truncated download. Other files load normally.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if prefix:
        reader = reader.option("pathGlobFilter", f"{prefix}*.json")
    files = reader.text(path, wholetext=True).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )
    body = F.col("body")
    judged = files.withColumn(
        "reason",
        F.when(body.isNull() | (F.trim(F.regexp_replace(body, r"\s", " ")) == ""), "empty")
        .when(~is_json_object(body), "malformed"),
    )
    pages = judged.where(F.col("reason").isNull()).select(
        F.from_json("body", schema).alias("p"), "source_file", "fetched_at"
    ).select("p.*", "source_file", "fetched_at")
    rejected = judged.where(F.col("reason").isNotNull()).select("source_file", "reason")
    return pages, rejected
