"""Byte-level BPE encoding and decoding of documents with a local rank file.

Token ids are packed as little-endian unsigned 32-bit integers in one binary value per document, the form in
which token files are usually stored. The rank file must be readable under the same path on every executor.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lakekit.llm.text import per_batch, with_text

# The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters with the Unicode property White_Space, which \s means in the split pattern.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = re.compile(f"[{_SPACE}]{{256,}}")
_SPACE_BEGINS = re.compile(f"(?<![{_SPACE}])[{_SPACE}]")


@lru_cache(maxsize=4)
def encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file: lines of a base64 token and its rank. Kept per Python worker."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, longest: int = 1 << 16) -> Iterator[str]:
    """Cut a text where a match of the split pattern always ends, so that pieces encode like the whole.

    A match never runs from a character into white space after it, and in a run of white space before another
    character it ends ahead of the last space. Long runs are cut at both places, because matching them inside
    a text exhausts the regex engine; otherwise a piece ends at the first white space past ``longest``.
    """
    cuts = [0]
    for run in _LONG_SPACE.finditer(text):
        cuts += [run.start(), run.end() - 1] if run.end() < len(text) else [run.start()]
    cuts.append(len(text))
    for at, end in zip(cuts, cuts[1:]):
        while end - at > longest and (space := _SPACE_BEGINS.search(text, at + longest, end)):
            yield text[at : space.start()]
            at = space.start()
        if end > at:
            yield text[at:end]


def encode_text(enc: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a text. A long run of white space is one match, so it is encoded without the regex."""
    pieces = [enc._encode_single_piece(p) if _LONG_SPACE.fullmatch(p) else enc.encode_ordinary(p) for p in safe_pieces(text)]
    return np.fromiter((i for p in pieces for i in p), dtype="<u4", count=sum(map(len, pieces)))


def encode(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``token_ids`` (packed, empty for an empty or null text).

    Text that looks like a special token is encoded as ordinary text. Repeated rows stay repeated.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("token_ids", pa.binary())])

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        enc = encoding(rank_file, pattern)
        return {"doc_id": batch.column("doc_id"),
                "token_ids": [encode_text(enc, t).tobytes() for t in batch.column("text").to_pylist()]}

    return with_text(docs, "doc_id").mapInArrow(per_batch(run, schema), "doc_id long, token_ids binary")


def decode(tokens: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``tokens`` with ``text_bytes``: the bytes that each row's ``token_ids`` stand for.

    Bytes rather than text, as a slice of tokens can end within a character. Null ids give null bytes.
    """
    columns = [c for c in tokens.columns if c.lower() != "text_bytes"]
    kept = tokens.select(*columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(rank_file, pattern)
        for batch in batches:
            texts = [None if ids is None else enc.decode_bytes(np.frombuffer(ids, "<u4").tolist())
                     for ids in batch.column("token_ids").to_pylist()]
            yield batch.append_column("text_bytes", pa.array(texts, pa.binary()))

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("text_bytes", T.BinaryType())]))
