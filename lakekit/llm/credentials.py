"""Find secrets in documents, and link credentials whose parts stand apart.

Three kinds are certain enough to report alone: values assigned to a telling name (``assign``), cloud access
ids (``access``) and long hexadecimal runs (``hex``). Others are weak: an account name, a random-looking value
or an address is harmless by itself, but together they let someone in. Weak parts are therefore reported only
where complementary parts stand in the same scope: the same block of text (blocks end at blank lines), at most
``reach`` characters apart. A key may be wrapped over many lines: values with nothing but white space and
punctuation between them are one value, reported whole if any of them is.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.llm.text import per_batch, slices, with_text

KINDS = ("assign", "access", "hex", "identifier", "value", "endpoint")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_IDENTIFIER = re.compile(
    r"""\b(?:user(?:_?name)?|login|account|client_?id|(?:access_?)?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@+-]{3,}""",
    re.ASCII | re.IGNORECASE)
_VALUE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[a-z+/_-]*[A-Z0-9])[A-Za-z0-9+/_-]{16,}={0,2}")
_ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+|\bhost(?:name)?["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]+""",
                       re.ASCII)
_BLANK_LINE = re.compile(r"\n[ \t\r]*\n")
_BETWEEN_LINES = re.compile(r"[\W_]*")
_NEXT_LINE = re.compile(r"""["'\\,+\x20\t]*\r?\n["'\x20\t]*([A-Za-z0-9+/_-]+={0,2})(?=["',;\x20\t\r]*(?:\n|\Z))""")

# Every reported span lies in a text with at least one of these: weak values never count by themselves.
_WORTH_A_LOOK = (r"(?i)password|passwd|secret|token|api_?key|user|login|account|client_?id|key_?id|://|host"
                 r"|(?-i)AKIA[A-Z0-9]|[0-9a-f]{24}")


class Span(NamedTuple):
    """A finding in code points, end exclusive."""

    start: int
    rank: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.rank]}:{self.start}:{self.end}"


def certain_spans(text: str) -> list[Span]:
    """The secrets that count alone, in order of start and kind."""
    found = [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _random_looking(value: str) -> bool:
    return any(c.isdigit() for c in value) and any(c.isupper() for c in value) and any(c.islower() for c in value)


def _overlap_with(spans: list[Span]) -> Callable[[re.Match], bool]:
    """Tells whether a match overlaps one of ``spans``, by a search in their union."""
    starts, ends = [], []
    for span in sorted(spans):
        if ends and span.start <= ends[-1]:
            ends[-1] = max(ends[-1], span.end)
        else:
            starts.append(span.start)
            ends.append(span.end)

    def overlaps(m: re.Match) -> bool:
        at = bisect_left(starts, m.end()) - 1
        return at >= 0 and ends[at] > m.start()

    return overlaps


def _any_near(spans: list[Span], starts: list[int], scope: tuple[int, int], reach: int, to: Span) -> bool:
    """Whether one of ``spans`` (with sorted ``starts``) lies in the scope, within ``reach`` of ``to``, outside it."""
    low = bisect_left(starts, scope[0])
    at = bisect_left(starts, to.end)
    if at < len(spans) and spans[at].start < min(scope[1], to.end + reach):
        return True
    # Spans of one kind do not overlap, so the last one that starts before ``to`` is the nearest.
    at = bisect_right(starts, to.start) - 1
    while at >= low and spans[at].end > to.start:
        at -= 1
    return at >= low and to.start - spans[at].end < reach


def _wrapped_values(text: str, values: list[Span], blocks: list[int]) -> list[list[Span]]:
    """``values`` in runs that are one value over several lines.

    Two lines of one length show that a value is wrapped. Its further lines then count whatever they look like, up
    to the first shorter one, which is the last.
    """
    runs: list[list[Span]] = []
    for value in values:
        last = runs[-1][-1] if runs else None
        if last and value.start < last.end:
            continue  # already taken as a further line
        same_block = last and bisect_right(blocks, last.start) == bisect_right(blocks, value.start)
        if same_block and _BETWEEN_LINES.fullmatch(text, last.end, value.start):
            runs[-1].append(value)
        else:
            runs.append([value])
        run = runs[-1]
        while len(run) > 1 and (width := run[-1].end - run[-1].start) == run[-2].end - run[-2].start:
            line = _NEXT_LINE.match(text, run[-1].end)
            if not line or line.end(1) - line.start(1) > width:
                break
            run.append(Span(line.start(1), 4, line.end(1)))
    return runs


def linked_spans(text: str, certain: list[Span], reach: int) -> list[Span]:
    """Weak parts that complementary parts in their scope make worth reporting."""
    overlaps = _overlap_with(certain)
    identifiers = [Span(m.start(), 3, m.end()) for m in _IDENTIFIER.finditer(text) if not overlaps(m)]
    endpoints = [Span(m.start(), 5, m.end()) for m in _ENDPOINT.finditer(text)]
    if not identifiers and not endpoints and not any(s.rank == 1 for s in certain):
        return []
    taken = _overlap_with(certain + identifiers + endpoints)
    values = [Span(m.start(), 4, m.end()) for m in _VALUE.finditer(text) if _random_looking(m.group()) and not taken(m)]
    blocks = [0, *(m.end() for m in _BLANK_LINE.finditer(text)), len(text) + 1]
    who = sorted(identifiers + [s for s in certain if s.rank == 1])
    what = sorted(values + [s for s in certain if s.rank != 1])
    starts = {id(spans): [s.start for s in spans] for spans in (who, what, endpoints)}

    def near(spans: list[Span], to: Span) -> bool:
        block = bisect_right(blocks, to.start) - 1
        return _any_near(spans, starts[id(spans)], (blocks[block], blocks[block + 1]), reach, to)

    found = [s for s in identifiers if near(what, s)]
    for run in _wrapped_values(text, values, blocks):
        if any(near(who, s) or near(endpoints, s) for s in run):
            found += run
    found += [s for s in endpoints if near(what, s) and near(who, s)]
    return found


def _worth_a_look(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Position and text of those that may hold a secret."""
    for i in np.flatnonzero(pc.match_substring_regex(texts.fill_null(""), _WORTH_A_LOOK).to_numpy(zero_copy_only=False)):
        yield int(i), texts[int(i)].as_py()


def find_credentials(docs: DataFrame, reach: int = 300) -> DataFrame:
    """One row per document: ``doc_id``, ``certain`` and ``spans``.

    Both are arrays of structs ``kind``, ``start``, ``end`` (code points, end exclusive), ordered by start and
    kind; ``spans`` also holds the linked weak parts. An empty or null text has no spans; repeated rows stay.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    schema = pa.schema([("doc_id", pa.int64()), ("certain", span), ("spans", span)])
    rows = lambda spans: [{"kind": KINDS[s.rank], "start": s.start, "end": s.end} for s in spans]

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        certain, spans = [[] for _ in range(batch.num_rows)], [[] for _ in range(batch.num_rows)]
        for i, text in _worth_a_look(batch.column("text")):
            found = certain_spans(text)
            certain[i] = rows(found)
            spans[i] = rows(sorted(found + linked_spans(text, found, reach)))
        return {"doc_id": batch.column("doc_id"), "certain": certain, "spans": spans}

    fields = "array<struct<kind:string,start:int,end:int>>"
    return with_text(docs, "doc_id").mapInArrow(per_batch(run, schema), f"doc_id long, certain {fields}, spans {fields}")


def redact_text(text: str, reach: int = 300) -> str:
    """The text with every finding replaced by its kind in brackets; overlapping findings become one."""
    found = certain_spans(text)
    out, at = [], 0
    for span in sorted(found + linked_spans(text, found, reach)):
        if span.start >= at:
            out += [text[at : span.start], f"[{KINDS[span.rank]}]"]
        at = max(at, span.end)
    return "".join(out) + text[at:]


def redact(docs: DataFrame, reach: int = 300) -> DataFrame:
    """``docs`` with credentials in ``text`` replaced by their kind. No row is dropped; a null text stays null.

    ``n_chars``, where there is such a column, follows the new text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                column = part.schema.get_field_index("text")
                changed = {i: redact_text(text, reach) for i, text in _worth_a_look(part.column(column))}
                if changed:
                    texts = part.column(column).to_pylist()
                    for i, text in changed.items():
                        texts[i] = text
                    part = part.set_column(column, part.schema.field(column), pa.array(texts, part.column(column).type))
                yield part

    redacted = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return redacted
