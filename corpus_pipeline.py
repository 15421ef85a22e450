"""Turn a table of documents into training tokens: clean, deduplicate, redact, mix and encode.

Each stage is a function of the session, the documents that the stage before it kept, and the folder holding
the input tables. :func:`run` writes every stage's result as Parquet in the shared folder named by
``spark.checkpoint.dir`` and reads it back, so a failed run repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm import bpe, credentials, mixing, near_duplicates, repetition
from lakekit.sources.sinks import fresh_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    return repetition.keep_unrepetitive(docs.select(*COLUMNS))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_representatives(docs.select(*COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return credentials.redact(docs.select(*COLUMNS))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents source by source up to each source's target, repeating small sources."""
    return mixing.mix_sources(docs.select(*COLUMNS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of each document, with the length and checksum of the bytes that they decode to.

    The rank file lies in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = bpe.decode(bpe.encode(docs, ranks), ranks)
    return tokens.select("doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                         F.octet_length("text_bytes").cast("long").alias("n_bytes"), F.crc32("text_bytes").alias("text_crc32"))


STAGES = [
    ("quality rules", keep_clean),
    ("near-duplicates", keep_one_of_each),
    ("secret scan", redact_secrets),
    ("source mix", mix_to_targets),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
