"""Recover the films of feed pages that were cut off or damaged.

A page is read from its start until its JSON breaks. Every element of the ``results`` list that ended before
the break is whole and can be used; what follows is lost.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit import schemas
from lakekit.sources.responses import with_reason
from lakekit.sources.sinks import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEEDS = ("filmes_populares", "filmes_em_cartaz")


def _refuse(constant: str):
    raise ValueError(constant)


def complete_elements(body: str) -> list[tuple[int, str]]:
    """Position and text of the complete objects in the body's top-level ``results`` list, up to the first damage."""
    decode = json.JSONDecoder(parse_constant=_refuse).raw_decode
    space = re.compile(r"[ \t\r\n]*")
    at, found = 0, []

    def symbol(allowed: str) -> str:
        nonlocal at
        at = space.match(body, at).end()
        if body[at : at + 1] not in tuple(allowed):
            raise ValueError(f"expected one of {allowed} at {at}")
        at += 1
        return body[at - 1]

    def value():
        nonlocal at
        begin = space.match(body, at).end()
        parsed, at = decode(body, begin)
        return parsed, body[begin:at]

    try:
        symbol("{")
        while True:
            name, _ = value()
            symbol(":")
            at = space.match(body, at).end()
            if name == "results" and body[at : at + 1] == "[":
                at, found, position = at + 1, [], 0
                if body[space.match(body, at).end() :][:1] != "]":
                    while True:
                        parsed, text = value()
                        found += [(position, text)] if isinstance(parsed, dict) else []
                        position += 1
                        if symbol(",]") == "]":
                            break
                else:
                    symbol("]")
            else:
                value()
            if not isinstance(name, str) or symbol(",}") == "}":
                return found
    except (ValueError, RecursionError):
        return found


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("position", T.IntegerType()), T.StructField("text", T.StringType())])))
def _elements(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda body: [{"position": p, "text": t} for p, t in complete_elements(body)])


def salvage_pages(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Films recovered from the damaged feed pages of a response log, and the pages that yield none.

    Films carry ``resource``, ``page``, ``requested_at`` and their ``position`` in the page; fields are typed as in
    clean pages. Responses logged twice count once.
    """
    feeds = responses.where(F.col("resource").isin(*FEEDS) & (F.col("status") == 200))
    damaged = with_reason(feeds).where("reason = 'malformed'").distinct()
    read = stored(damaged.withColumn("elements", _elements("body")), "damaged-pages")
    films = read.select("resource", "page", "requested_at", F.inline("elements")).withColumn("film", F.from_json("text", schemas.FILM))
    lost = read.where(F.size("elements") == 0).select("resource", "page", "requested_at", "status", "reason", "body")
    return films.select("resource", "page", "requested_at", "position", "film.*"), lost
