"""The typing rules on thousands of generated strings, against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import random
import re

from lakekit.functions.typing import parse_date, parse_double, parse_int

ALPHABET = "0123456789+-. x\\N"


def _int(s):
    t = None if s is None else s.strip(" ")
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def _double(s):
    t = None if s is None else s.strip(" ")
    if t is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    return float(t)


def _date(s):
    m = None if s is None else re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", s)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def test_rules_on_generated_text(spark):
    rng = random.Random(11)
    values = [None, "", " ", "\\N"]
    for _ in range(3000):
        n = rng.randint(1, 12)
        values.append("".join(rng.choice(ALPHABET) for _ in range(n)))
    for _ in range(500):
        values.append(f"{rng.randint(0, 9999):04d}-{rng.randint(0, 13)}-{rng.randint(0, 32)}")
        values.append(str(rng.choice([2**31 - 1, 2**31, -2**31, -2**31 - 1, rng.randint(-10**12, 10**12)])))
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", parse_int("v").alias("i"), parse_double("v").alias("d"), parse_date("v").alias("t")).collect()
    for r in rows:
        assert r.i == _int(r.v), r.v
        assert r.d == _double(r.v), r.v
        assert r.t == _date(r.v), r.v
