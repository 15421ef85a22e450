"""Predict a film's genres from its overview text: multi-label naive Bayes trained with Spark aggregations.

Training films are the popular-feed entries, one per film id: its overview (the greatest text among its
readings) and the union of its genre ids as labels. Every genre is an independent yes/no decision scored
with multinomial naive Bayes (films with the genre against films without it, Laplace smoothing ``alpha``).

The model is a handful of aggregations: word counts overall, word counts per genre (one row per genre and
word actually seen together), token totals per genre and document counts per genre. Scoring a film needs
no genre-by-vocabulary table: a word's weight for a genre it never appeared with splits into a per-genre
constant and a per-word term, so

    score(film, genre) = prior(genre) + c(genre) * tokens(film) - sum of log(count(word) + alpha)
                         + sum of delta(genre, word) over the film's words seen with that genre

where only ``delta`` needs a join, and only on the (genre, word) pairs that occur in training. A genre is
predicted when its score is above zero. Films are split into training and held-out sets by a hash of their
id, so the split is stable across runs and scales; both sets are used whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.plans.feeds import elements
from lakekit.sources.sinks import shared_dir


def film_documents(pages: DataFrame) -> DataFrame:
    """One row per film id of the feed: ``overview`` text and ``labels``, the union of its genre ids."""
    return elements(pages, ("source_file",), ["overview", "genre_ids"]).groupBy("id").agg(
        F.max("overview").alias("overview"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.coalesce("genre_ids", F.array().cast("array<int>"))))))
        .alias("labels"),
    )


def tokens(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def held_out(id_col: Column, folds: int = 5) -> Column:
    """True for the films kept out of training: one hash fold of the ids."""
    return F.pmod(F.xxhash64(id_col), F.lit(folds)) == 0


@dataclass
class NaiveBayesModel:
    word_stats: DataFrame     # word, log_count = log(count(word) + alpha)
    deltas: DataFrame         # genre_id, word, delta
    genre_stats: DataFrame    # genre_id, prior, c, train_films
    genres: list[int]


def train(docs: DataFrame, alpha: float = 1.0) -> NaiveBayesModel:
    """Fit the per-genre naive Bayes model on ``docs`` (``id``, ``overview``, ``labels``)."""
    shared_dir(docs.sparkSession)
    occurrences = docs.select("labels", F.explode(tokens(F.col("overview"))).alias("word"))
    per_word = occurrences.groupBy("word").agg(F.count(F.lit(1)).alias("n_w")).checkpoint(eager=True)
    per_genre_word = occurrences.select(F.explode("labels").alias("genre_id"), "word").groupBy("genre_id", "word").agg(
        F.count(F.lit(1)).alias("n_gw")
    ).checkpoint(eager=True)
    totals = per_word.agg(F.sum("n_w").alias("tokens"), F.count(F.lit(1)).alias("vocabulary")).first()
    n_tokens, vocabulary = totals["tokens"] or 0, totals["vocabulary"]
    n_docs = docs.count()
    genre_docs = docs.select(F.explode("labels").alias("genre_id")).groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("train_films")
    )
    genre_tokens = per_genre_word.groupBy("genre_id").agg(F.sum("n_gw").alias("n_g"))
    genre_stats = genre_docs.join(genre_tokens, "genre_id", "left").fillna(0, ["n_g"])
    a, av = F.lit(float(alpha)), F.lit(float(alpha) * vocabulary)
    in_g = F.col("n_g") + av
    out_g = F.lit(float(n_tokens)) - F.col("n_g") + av
    genre_stats = genre_stats.select(
        "genre_id", "train_films",
        (F.log(F.col("train_films") + 1.0) - F.log(F.lit(float(n_docs)) - F.col("train_films") + 1.0)).alias("prior"),
        (F.log(a) - F.log(in_g) + F.log(out_g)).alias("c"),
    )
    genre_stats = genre_stats.checkpoint(eager=True)
    genres = [r.genre_id for r in genre_stats.select("genre_id").collect()]  # the genre vocabulary, not the films
    deltas = per_genre_word.join(per_word, "word").select(
        "genre_id", "word",
        (F.log(F.col("n_gw") + a) - F.log(F.col("n_w") - F.col("n_gw") + a) - F.log(a) + F.log(F.col("n_w") + a)).alias("delta"),
    )
    word_stats = per_word.select("word", F.log(F.col("n_w") + a).alias("log_count"))
    return NaiveBayesModel(word_stats, deltas, genre_stats, sorted(genres))


def genre_scores(model: NaiveBayesModel, docs: DataFrame) -> DataFrame:
    """``(id, genre_id, score)`` for every film of ``docs`` and every genre of the model."""
    tf = docs.select("id", F.explode(tokens(F.col("overview"))).alias("word")).groupBy("id", "word").agg(
        F.count(F.lit(1)).alias("tf")
    )
    words = tf.join(model.word_stats, "word")
    per_doc = words.groupBy("id").agg(F.sum("tf").alias("n_tokens"), F.sum(F.col("tf") * F.col("log_count")).alias("u"))
    overlap = words.join(model.deltas, "word").groupBy("id", "genre_id").agg(F.sum(F.col("tf") * F.col("delta")).alias("d"))
    grid = docs.select("id", F.explode(F.array(*[F.lit(g) for g in model.genres]).cast("array<int>")).alias("genre_id"))
    return (
        grid.join(model.genre_stats, "genre_id")
        .join(per_doc, "id", "left")
        .join(overlap, ["id", "genre_id"], "left")
        .select(
            "id", "genre_id",
            (F.col("prior") + F.col("c") * F.coalesce("n_tokens", F.lit(0)) - F.coalesce("u", F.lit(0.0))
             + F.coalesce("d", F.lit(0.0))).alias("score"),
        )
    )


def evaluate(model: NaiveBayesModel, docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per genre on held-out ``docs``: films, true and false positives, false negatives, precision, recall, F1."""
    scored = genre_scores(model, docs).join(docs.select("id", "labels"), "id").select(
        "genre_id", (F.col("score") > 0).alias("predicted"), F.array_contains("labels", F.col("genre_id")).alias("actual")
    )
    counts = scored.groupBy("genre_id").agg(
        F.count(F.when(F.col("actual"), 1)).alias("test_films"),
        F.count(F.when(F.col("actual") & F.col("predicted"), 1)).alias("true_positives"),
        F.count(F.when(~F.col("actual") & F.col("predicted"), 1)).alias("false_positives"),
        F.count(F.when(F.col("actual") & ~F.col("predicted"), 1)).alias("false_negatives"),
    )
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    precision = F.try_divide(tp.cast("double"), tp + fp)
    recall = F.try_divide(tp.cast("double"), tp + fn)
    names = lookup.groupBy("genre_id").agg(F.max("genre_name").alias("genre_name"))
    return counts.join(model.genre_stats.select("genre_id", "train_films"), "genre_id").join(names, "genre_id", "left").select(
        "genre_id", "genre_name", "train_films", "test_films", "true_positives", "false_positives", "false_negatives",
        precision.alias("precision"), recall.alias("recall"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f1"),
    )


def overview_genre_classifier(pages: DataFrame, lookup: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Train on four fifths of the feed's films and report per-genre held-out quality on the rest."""
    shared_dir(pages.sparkSession)
    docs = film_documents(pages).checkpoint(eager=True)
    test = held_out(F.col("id"))
    model = train(docs.where(~test), alpha)
    return evaluate(model, docs.where(test), lookup)
