"""Break the movie credits down by the items of their lists, without building the product of the lists.

The TRUSTED movies table has a row for every combination of a credit's list items. A subtotal needs only the items of
the columns that it keeps; each combination of them stands for as many rows as the other lists' sizes multiply to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.functions.typing import split_list
from lakekit.plans.trusted import movie_rows_exist
from lakekit.plans.trusted_sql import TRUSTED_MOVIES

BREAKDOWN = ("genero", "generoArtista", "profissao")


def _with_subtotals(rows: DataFrame) -> DataFrame:
    """Rows whose lists are replaced by each of their items, and by null for all of them; ``n`` counts what a row stands for."""
    for c in BREAKDOWN:
        items = F.concat(F.col("_items"), F.array(F.lit(None).cast("string")))
        rows = rows.withColumn("_items", split_list(c)).withColumn(c, F.explode(items)).withColumn(
            "n", F.when(F.col(c).isNull(), F.col("n") * F.size("_items")).otherwise(F.col("n"))).drop("_items")
    return rows


def _holders(credits: DataFrame, holder: str) -> DataFrame:
    """How many different values of ``holder`` each combination has.

    Once its equal lists are removed, a holder has few rows left, however many credits it has. They are brought together, so
    that its combinations are told apart where they are built.
    """
    lists = credits.where(F.col(holder).isNotNull()).select(holder, *BREAKDOWN).distinct().repartition(holder)
    each = _with_subtotals(lists.withColumn("n", F.lit(1))).select(holder, *BREAKDOWN).distinct()
    return each.groupBy(*BREAKDOWN).agg(F.count(F.lit(1)).alias("n"))


def credit_breakdown(credits: DataFrame) -> DataFrame:
    """TRUSTED rows, distinct titles and artists for every combination of genre, category and profession.

    Subtotals leave out one or more of the three, which are then null. ``credits`` are landed movie credits.
    """
    credits = credits.where(movie_rows_exist())
    lists = credits.groupBy(*BREAKDOWN).agg(F.sum(F.size(split_list("titulosMaisConhecidos"))).alias("n"))
    counts = {"rows": _with_subtotals(lists), "titles": _holders(credits, "id"), "artists": _holders(credits, "nomeArtista")}
    parts = None
    for name, counted in counts.items():
        part = counted.select(*BREAKDOWN, *[(F.col("n") if c == name else F.lit(0)).cast("bigint").alias(c) for c in counts])
        parts = part if parts is None else parts.unionByName(part)
    return parts.groupBy(*BREAKDOWN).agg(*[F.sum(c).alias(c) for c in counts])


CREDIT_BREAKDOWN = f"""
SELECT genero, generoArtista, profissao, count(*) AS rows, count(DISTINCT id) AS titles, count(DISTINCT nomeArtista) AS artists
FROM ({TRUSTED_MOVIES.strip().rstrip(';')}) GROUP BY CUBE (genero, generoArtista, profissao)
"""
