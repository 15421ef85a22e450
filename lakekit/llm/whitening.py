"""Whitening of embeddings with components from the exact spectrum of their covariance.

Entries are read as whole numbers of small steps, so that sums over any number of vectors have no rounding errors
and do not depend on their order. Spark adds up the products of the entries; the components then follow from
that one integer matrix (:mod:`lakekit.llm.exact_spectrum`), its larger parts as Spark tasks too. Whitened vectors
have covariance one in every component and zero between them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructType

from lakekit.llm import exact_spectrum

_MOST_STEPS = 2.0**52  # entries beyond this many steps count as this many
_EXACT = 2.0**53  # whole numbers below this are exact in floating point


class Whitening(NamedTuple):
    """Components fitted to ``n`` vectors, for entries in steps.

    ``sums`` holds the sum of each entry, ``components`` a unit vector a row by falling variance, ``spread`` the
    square root of each one's sum of squares times ``n`` and ``explained`` its share of all variance.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    spread: np.ndarray
    explained: list[float]
    steps: int


def _steps(column: pa.Array, steps: int) -> np.ndarray:
    """Vectors of one length as a matrix of whole steps, rounded down."""
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(column), -1)
    with np.errstate(over="ignore"):
        return np.clip(np.floor(entries * steps), -_MOST_STEPS, _MOST_STEPS)


def _products(y: np.ndarray) -> np.ndarray:
    """The exact sum over rows of 1 and the row's entries, each times each."""
    y = np.concatenate((np.ones((len(y), 1)), y), axis=1)
    if np.abs(y).max() ** 2 * len(y) < _EXACT:
        return (y.T @ y).astype(np.int64).astype(object)
    whole = y.astype(np.int64).astype(object)
    return whole.T @ whole


def _summed(rows: DataFrame, part: Callable[[pa.Array], np.ndarray], value_type: str) -> list:
    """The sum over all batches of the array that ``part`` makes of a batch's only column, flattened."""
    arrow = to_arrow_schema(StructType.fromDDL(f"place int, value {value_type}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part(batch.column(0)).ravel() for batch in batches if batch.num_rows]
        if parts:
            values = sum(parts[1:], parts[0])
            values = [Decimal(v) for v in values] if value_type.startswith("decimal") else values
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values, arrow.field(1).type)], schema=arrow)

    totals = rows.mapInArrow(run, f"place int, value {value_type}").groupBy("place").agg(F.sum("value"))
    return [value for _, value in sorted(totals.collect())]  # as many as a batch's array has


def usable_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector can be whitened.

    Left out are null and empty vectors, ones with a null or non-finite entry, and ones of another length than most.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    sound = vectors.where(F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False)))
    length = sound.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return sound.where(F.size(vector) == (length[0] if length else 0))


def fit(vectors: DataFrame, vector: str, components: int = 32, steps: int = 64) -> Whitening | None:
    """The greatest components of all rows of :func:`usable_vectors`; None without rows.

    Entries are rounded down to whole ``1 / steps``. Components without variance are left out.
    """
    spark = vectors.sparkSession
    products = _summed(vectors.select(vector), lambda column: _products(_steps(column, steps)), "decimal(38, 0)")
    if not products:
        return None
    size = round(len(products) ** 0.5)
    products = [[int(v) for v in products[i * size : (i + 1) * size]] for i in range(size)]
    n, sums = products[0][0], products[0][1:]
    scatter = [[n * v - a * b for v, b in zip(row[1:], sums)] for row, a in zip(products[1:], sums)]
    trace = sum(scatter[i][i] for i in range(size - 1))
    if not trace:
        return Whitening(n, sums, np.zeros((0, size - 1)), np.zeros(0), [], steps)

    residues = F.udf(lambda p: exact_spectrum.polynomial_modulo(scatter, p), "array<long>")
    primes = spark.createDataFrame([(p,) for p in exact_spectrum.primes_for(scatter)], "p long")
    polynomial = exact_spectrum.combine_residues(dict(primes.select("p", residues("p")).collect()))
    roots, scale = exact_spectrum.greatest_roots(polynomial, components)
    solve = F.udf(lambda root, count: exact_spectrum.eigenvectors(scatter, int(root), scale, count).tolist(), "array<array<double>>")
    distinct = [(k, str(root), count) for k, (root, count) in enumerate(exact_spectrum.repeated(roots))]
    solved = spark.createDataFrame(distinct, "k int, root string, count int").select("k", solve("root", "count")).collect()
    return Whitening(n, sums, np.array([v for _, found in sorted(solved) for v in found]),
                     np.array([(root / (1 << scale)) ** 0.5 for root in roots]),
                     [root / (trace << scale) for root in roots], steps)


def whiten(vectors: DataFrame, vector: str, whitening: Whitening) -> DataFrame:
    """Rows of :func:`usable_vectors` with ``whitened`` (array of double, an entry a component) and ``deviation``.

    ``deviation`` (decimal) is the squared distance from the mean in steps times ``n`` squared, exactly. Columns of
    ``vectors`` with these names are replaced.
    """
    own = F.struct(*[c for c in vectors.columns if c not in ("whitened", "deviation")])
    rows = vectors.select(own.alias("row"), F.col(vector).alias("vector"))
    schema = StructType([rows.schema["row"]]).add("whitened", ArrayType(DoubleType())).add("deviation", DecimalType(38, 0))
    arrow = to_arrow_schema(schema)
    n, sums, components, spread, _, steps = whitening
    widest = max(map(abs, sums), default=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            y = _steps(batch.column("vector"), steps)
            small = (n * np.abs(y).max() + widest) ** 2 * y.shape[1] < 2.0**62
            apart = n * y.astype(np.int64 if small else object) - np.array(sums, dtype=np.int64 if small else object)
            projected = apart.astype(float) @ components.T / spread
            offsets = np.arange(len(y) + 1) * len(spread)
            columns = [batch.column("row"),
                       pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(projected.ravel())),
                       pa.array([Decimal(int(v)) for v in (apart * apart).sum(axis=1)], pa.decimal128(38, 0))]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return rows.mapInArrow(run, schema).select("row.*", "whitened", "deviation")


def identity_error(whitened: DataFrame, n: int) -> float:
    """Largest difference between the covariance of ``whitened`` over its ``n`` rows and the identity matrix."""
    matrix = lambda column: column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    rows = whitened.select("whitened")
    means = np.array(_summed(rows, lambda column: matrix(column).sum(axis=0), "double")) / n
    if not len(means):
        return 0.0

    def products(column: pa.Array) -> np.ndarray:
        centred = matrix(column) - means
        return centred.T @ centred

    covariance = np.array(_summed(rows, products, "double")).reshape(len(means), -1) / n
    return float(np.abs(covariance - np.eye(len(means))).max())
