"""Track which fields and types an API has sent, so that a changed format is noticed before it turns into nulls."""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.sources.responses import clean_responses

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def typed_paths(body: str) -> set[tuple[str, str]]:
    """Path and type of every value in a JSON object: names joined by dots, ``[]`` for an element of a list."""
    found, todo = set(), [("", json.loads(body))]
    while todo:
        path, value = todo.pop()
        if path:
            found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            todo += [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", v) for v in value]
    return found


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("type", T.StringType())])))
def _typed_paths(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda body: [{"path": p, "type": t} for p, t in typed_paths(body)])


def response_schema_drift(responses: DataFrame) -> DataFrame:
    """Per resource, path and type: clean responses with such a value, and when the first and last were requested.

    Responses logged twice count once.
    """
    seen = clean_responses(responses.distinct()).select("resource", "requested_at", F.inline(_typed_paths("body")))
    return seen.groupBy("resource", "path", "type").agg(
        F.count(F.lit(1)).alias("responses"), F.min("requested_at").alias("first_seen"), F.max("requested_at").alias("last_seen"))
