"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled order that reruns repeat. A document's virtual finish
time is the number of words its source has served up to its end, divided by the source's target; serving the
documents in that order keeps all sources on course for their targets at any point. Sources that are smaller
than their target are served again from the start, up to ``most_repeats`` times in all. The mix ends where the
words served reach the total budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakekit.llm.histogram import split_points
from lakekit.sources.sinks import shared_dir

# Virtual times are compared as whole numbers of this part of a full run.
_TICKS = 1 << 40


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """Targets of sources, from a DataFrame of ``source`` and ``source_size`` with one row per source.

    Sources in code-point order, null last, take ``weights`` in turn and share the sum of all sizes by weight.
    No target exceeds ``most_repeats`` times its source's size: what the others then get is found by filling
    sources in the order in which they reach that limit. Adds ``target`` (double).
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # These windows order one row per source, not documents.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    by_fill = Window.orderBy(F.col("_most") / F.col("_weight"), "source")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("_weight").over(onward)
    filled = (
        sizes.withColumn("_weight", weight)
        .withColumn("_most", F.col("source_size") * float(most_repeats))
        .withColumn("_level", level)
        .withColumn("_full", F.col("_most") / F.col("_weight"))
        # The first source in filling order that does not reach its limit settles the level of the rest.
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_full"), F.struct("_full", "_level"))).over(everything)["_level"])
    )
    target = F.least(F.col("_most"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_most")))
    return filled.select("source", "source_size", target.alias("target"))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3, seed: int = 0,
             slice_rows: int = 2_000) -> DataFrame:
    """What the mix takes of each document.

    Columns: ``doc_id``, ``source``, ``size`` (words, 0 for a null text), ``source_size``, ``target`` of the
    source, ``first_time`` and ``round_time`` (virtual time of the document's first end and of a whole run of
    its source), ``repeats`` and ``taken`` (``repeats`` times ``size``). Repeated rows count as documents of
    their own. An empty table gives an empty mix.

    Running totals per source are taken over slices of its shuffled order with about ``slice_rows`` documents,
    whose sums are then added up, so that a source with most of the rows is spread over many tasks.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    shuffle = F.xxhash64(F.lit(seed), "doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    rows = docs.select("doc_id", "source", word_count("text").alias("size"), shuffle.alias("_order")).checkpoint()
    by_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    targets = source_targets(by_source.select("source", "source_size"), weights, most_repeats)
    slices = F.ceil(F.col("_rows") / slice_rows)
    targets = by_source.select(F.col("source").alias("_s"), slices.alias("_slices")).join(
        targets, F.col("_s").eqNullSafe(F.col("source"))).drop("_s").withColumnRenamed("source", "_source")
    rows = rows.join(targets, rows["source"].eqNullSafe(targets["_source"])).drop("_source")
    # The order's sign bit flipped and scaled to the number of slices: consecutive parts of the shuffled order.
    part = F.floor((F.shiftright("_order", 32) + F.lit(1 << 31)) * F.col("_slices") / F.lit(float(1 << 32)))
    rows = rows.withColumn("_slice", part)

    sums = rows.groupBy("source", "_slice").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("_source"), F.col("_slice").alias("_at"),
                       F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    within = Window.partitionBy("source", "_slice").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    served = rows.withColumn("_served", F.sum("size").over(within)).join(
        sums, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_at")))
    over_target = lambda words: F.coalesce(F.try_divide(words, F.col("target")), F.lit(0.0))
    timed = served.select(
        "doc_id", "source", "size", "source_size", "target",
        over_target(F.col("_earlier") + F.col("_served")).alias("first_time"),
        over_target(F.col("source_size")).alias("round_time"),
    ).checkpoint()

    runs = timed.where("size > 0").select("size", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda k: F.col("first_time") + k * F.col("round_time"))).alias("time"))
    budget = timed.agg(F.sum("size")).first()[0] or 0
    # Beyond twice the time in which every source reaches its target nothing is taken.
    runs = runs.where("time <= 2").select(F.ceil(F.col("time") * _TICKS).alias("key"), F.col("size").alias("weight"))
    end = split_points(runs, [budget], tolerance=0, least=0, most=2 * _TICKS + 1)[0] if budget else 0
    last = F.lit((end - 1) / _TICKS)
    fits = F.floor(F.try_divide(last - F.col("first_time"), F.col("round_time"))) + 1
    fits = F.greatest(F.lit(0), F.least(F.lit(most_repeats), fits)).cast("int")
    repeats = F.when(F.col("size") > 0, fits).otherwise(F.lit(0))
    return timed.withColumn("repeats", repeats).withColumn("taken", F.col("repeats") * F.col("size"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, in the order in which they are served; options as for :func:`plan_mix`.

    Has the columns of ``docs``, a document as often as the mix takes it. Documents without words carry no
    weight in the mix and are left out. Documents that share an id are taken alike, as often as the first.
    """
    plan = plan_mix(docs, **options).where("repeats > 0").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max("repeats").alias("_repeats"), F.min("first_time").alias("_first"), F.min("round_time").alias("_round"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))  # so that no column of docs meets one of ours
    taken = rows.where(word_count("row.text") > 0).join(plan, F.col("row.doc_id").eqNullSafe(F.col("_id")))
    taken = taken.select("row", "_first", "_round", F.explode(F.sequence(F.lit(0), F.col("_repeats") - 1)).alias("_run"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    served = taken.withColumn("_time", F.col("_first") + F.col("_run") * F.col("_round"))
    served = served.repartitionByRange(parts, "_time", "row.doc_id").sortWithinPartitions("_time", "row.doc_id")
    return served.select("row.*")
