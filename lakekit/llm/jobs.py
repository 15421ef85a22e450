"""Jobs that run the operators over a stored table of documents.

Each takes a :class:`~pyspark.sql.SparkSession` and ``root``, the folder holding ``documents.parquet``, works on
every whole text of it, and returns a compact result: ids, counts and digests by which runs can be compared.
The operators themselves return texts, spans and tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm import (
    bpe, credentials, fingerprints, language_id, merkle, mixing, passages, pseudo_likelihood, repetition, sharding,
    simhash, whitening,
)
from lakekit.llm.near_duplicates import near_duplicate_groups


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _joined_spans(spans: str) -> Column:
    one = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    return F.concat_ws(",", F.transform(spans, one))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the certain ones, and all spans as text."""
    found = credentials.find_credentials(_documents(spark, root))
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_joined_spans("certain"), 256).alias("base_sha256"), _joined_spans("spans").alias("spans"),
    )


def repetition_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures per document and whether it is kept."""
    judged = repetition.judge_repetition(_documents(spark, root))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "covered_words", "longest_repeat")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix of all sources takes of each document."""
    plan = mixing.plan_mix(_documents(spark, root))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of nearly equal bytes, with a gapless slot for each document."""
    shards = sharding.assign_shards(_documents(spark, root), shards=40, row_bytes=16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of each document's token ids and of the bytes that they decode to.

    ``tokenizer_dir`` holds the rank file; it defaults to the environment variable ``TOKENIZER_DIR``.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = bpe.decode(bpe.encode(_documents(spark, root), ranks), ranks)
    return tokens.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text_bytes", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent or more."""
    groups = near_duplicate_groups(_documents(spark, root), width=3, similarity=0.85)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits or fewer."""
    groups = simhash.simhash_groups(_documents(spark, root), width=3, radius=1)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of every document, by source, and whether it still holds after half of them lost their line ends."""
    docs = _documents(spark, root)
    fields = lambda text: merkle.digest_of(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    stripped = F.when(altered & F.contains("text", F.lit("\n")), fields(F.replace("text", F.lit("\n"), F.lit(""))))
    leaves = docs.select("doc_id", "source", fields(F.col("text")).alias("leaf"), stripped.alias("found"))
    proven = merkle.with_proofs(leaves.withColumn("found", F.coalesce("found", "leaf")), "source", "doc_id", "leaf")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings("proof"), 256).alias("proof_sha256"),
        merkle.fold("found", "proof").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding in the 32 components of greatest variance, scaled to variance one."""
    vectors = whitening.usable_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), "embedding").select("vec_id", "embedding")
    fitted = whitening.fit(vectors, "embedding", components=32, steps=64)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None or not fitted.explained:
        return spark.createDataFrame([], schema)
    whitened = whitening.whiten(vectors, "embedding", fitted)
    error = whitening.identity_error(whitened, fitted.n)
    explained = F.element_at(F.lit(fitted.explained), F.col("component"))
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).withColumn(
        "component", F.col("place") + 1).select(
        "vec_id", "component", F.lit(fitted.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))


def additive_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document and of an edited version, with their likeness.

    The edited text has its last quarter replaced by as much of the next document's beginning.
    """
    docs = fingerprints.with_next_text(_documents(spark, root))
    n_chars = F.char_length("text")
    cut = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - cut), F.substring(F.col("next.text"), F.lit(1), cut))
    docs = docs.select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), F.col("fingerprint").alias("own"),
                       F.col("next.fingerprint").alias("following"))
    docs = fingerprints.with_fingerprint(docs, "edited", "changed")
    return docs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text("own").alias("fingerprint"),
        fingerprints.as_text("changed").alias("edited_fingerprint"),
        fingerprints.likeness("own", "changed").alias("near_edited"),
        fingerprints.likeness("own", "following").alias("near_next"),
    )


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document by a network that learned from the labels of four fifths of them."""
    docs = _documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    net = language_id.train_on(docs.where(~held_out))
    return language_id.predict_language(docs, net).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document's wording is under a model of all documents, as it stands and with words exchanged."""
    scored = pseudo_likelihood.score_documents(_documents(spark, root))
    return scored.select("doc_id", "words", "score", "altered_score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of fifty words or more that documents share with earlier ones."""
    return passages.shared_passages(_documents(spark, root))
