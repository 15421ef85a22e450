"""Row generators: list explosion and struct flattening.

All of these are narrow transformations (``Generate`` and ``Project`` nodes): they never shuffle, so they
scale with the input and pipeline into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.functions.typing import split_list


def explode_delimited(df: DataFrame, column: str, keep_empty: bool = False) -> DataFrame:
    """Replace a packed list column by one row per item; a NULL list drops the row unless ``keep_empty``."""
    gen = F.explode_outer if keep_empty else F.explode
    return df.withColumn(column, gen(split_list(column)))


def explode_product(df: DataFrame, columns: list[str], keep_empty: bool = False) -> DataFrame:
    """Explode several packed lists in turn, giving their per-row Cartesian product."""
    for c in columns:
        df = explode_delimited(df, c, keep_empty)
    return df


def product_size(columns: list[str]) -> Column:
    """Rows that :func:`explode_product` makes from one input row: the product of the list lengths."""
    out = F.lit(1).cast("bigint")
    for c in columns:
        out = out * F.coalesce(F.array_size(split_list(c)), F.lit(0)).cast("bigint")
    return out


def flatten_struct(df: DataFrame, column: str, fields: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Lift the fields of a struct column to top-level columns, keeping the ``keep`` columns beside them."""
    keep = keep or []
    lifted = [F.col(f"{column}.{f}").alias(f) for f in fields] if fields else [F.col(f"{column}.*")]
    return df.select(*keep, *lifted)


def explode_structs(df: DataFrame, column: str, alias: str, keep_empty: bool = False) -> DataFrame:
    """One row per element of an array-of-struct column; NULL or empty arrays give no row."""
    gen = F.explode_outer if keep_empty else F.explode
    others = [c for c in df.columns if c != column]
    return df.select(*others, gen(column).alias(alias))


def explode_struct_fields(df: DataFrame, column: str, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per element of an array-of-struct column, with only ``fields`` lifted to columns.

    Each field is taken as an array (``column.field``) and the arrays are zipped back together before the
    explode. Spark prunes such field extractions down to the Parquet scan, so a job that needs three fields of
    a wide nested element reads only those three; exploding the whole struct would read every field. A NULL or
    empty array gives no rows; a NULL element gives a row of NULLs, as exploding the struct would.
    """
    keep = keep or []
    zipped = F.arrays_zip(*[F.col(f"{column}.{f}").alias(f) for f in fields])
    return df.select(*keep, F.explode(zipped).alias("_e")).select(*keep, *[F.col(f"_e.{f}").alias(f) for f in fields])
