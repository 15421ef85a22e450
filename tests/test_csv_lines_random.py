"""Raw CSV line parsing on generated lines, against a plain-Python statement of the rules."""

from __future__ import annotations

import random

from lakekit.schemas import MOVIE_CSV_COLUMNS
from lakekit.sources import csv_lines

HEADER = "|".join(MOVIE_CSV_COLUMNS)


def _split(text):
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "|" and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def _field(f):
    if f == "":
        return None
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        return f[1:-1].replace('""', '"')
    return f


def _expected(lines):
    records, rejected = {}, {}
    ok = lines[0][1].removesuffix("\r") == HEADER
    for no, line in lines:
        text = line.removesuffix("\r")
        if not ok:
            rejected[no] = "header"
        elif no == 1 or text.strip(" ") == "":
            continue
        elif text.count('"') % 2 == 1:
            rejected[no] = "quote"
        elif len(_split(text)) != 15:
            rejected[no] = "fields"
        else:
            records[no] = tuple(_field(f) for f in _split(text))
    return records, rejected


def _random_field(rng):
    kind = rng.random()
    word = "".join(rng.choice("ab é\\N,") for _ in range(rng.randint(0, 6)))
    if kind < 0.2:
        return ""
    if kind < 0.5:
        inner = word + rng.choice(["", "|", '""', '"" | ""'])
        return f'"{inner}"'
    if kind < 0.55:
        return word + '"'
    return word


def test_parser_on_generated_lines(spark):
    rng = random.Random(5)
    lines = [(1, HEADER + rng.choice(["", "\r"]))]
    for no in range(2, 400):
        n = rng.choice([15, 15, 15, 14, 16])
        line = "|".join(_random_field(rng) for _ in range(n))
        if rng.random() < 0.05:
            line = ""
        lines.append((no, line + rng.choice(["", "", "\r"])))
    df = spark.createDataFrame([("f.csv", no, line) for no, line in lines], "source_file string, line_no bigint, line string")
    want_records, want_rejected = _expected(lines)
    assert len(want_records) > 50 and {"quote", "fields"} <= set(want_rejected.values())
    got_records = {r.line_no: tuple(r[c] for c in MOVIE_CSV_COLUMNS) for r in csv_lines.parse_credit_lines(df).collect()}
    got_rejected = {r.line_no: r.reason for r in csv_lines.reject_credit_lines(df).collect()}
    assert got_rejected == want_rejected
    assert got_records == want_records
