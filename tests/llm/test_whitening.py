"""Whitening and the exact spectrum against plain numerical methods."""

from __future__ import annotations

import numpy as np
import pytest

from lakekit.llm import exact_spectrum, whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string, _vector string, place string"


def spectrum(matrix):
    found = {p: exact_spectrum.polynomial_modulo(matrix, p) for p in exact_spectrum.primes_for(matrix)}
    return exact_spectrum.combine_residues(found)


@pytest.mark.parametrize("seed", range(12))
def test_spectrum_of_generated_matrices(seed):
    rng = np.random.default_rng(seed)
    size, rank = int(rng.integers(1, 12)), int(rng.integers(1, 14))
    factor = rng.integers(-9, 10, (rank, size)) * rng.choice([0, 1], size)
    matrix = (factor.T @ factor).tolist()
    polynomial = spectrum(matrix)
    for x in (-3, 0, 2, 10):
        expected = np.linalg.det(x * np.eye(size) - np.array(matrix, dtype=float))
        assert sum(c * x**k for k, c in enumerate(polynomial)) == pytest.approx(expected, rel=1e-6, abs=1e-3)
    if not any(map(any, matrix)):
        return
    roots, scale = exact_spectrum.greatest_roots(polynomial, size)
    values = np.linalg.eigvalsh(np.array(matrix, dtype=float))[::-1]
    positive = values[values > 1e-7]
    assert np.array([r / 2**scale for r in roots]) == pytest.approx(positive, rel=1e-9)
    vectors = np.concatenate([exact_spectrum.eigenvectors(matrix, r, scale, n) for r, n in exact_spectrum.repeated(roots)])
    assert vectors @ vectors.T == pytest.approx(np.eye(len(roots)), abs=1e-12)
    assert np.array(matrix) @ vectors.T == pytest.approx(vectors.T * positive, abs=1e-9 * values[0])


def test_repeated_roots_have_orthogonal_vectors():
    matrix = [[3 if i == j else 1 for j in range(6)] for i in range(6)]
    roots, scale = exact_spectrum.greatest_roots(spectrum(matrix), 4)
    assert [r / 2**scale for r in roots] == [8, 2, 2, 2]
    assert [n for _, n in exact_spectrum.repeated(roots)] == [1, 3]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) * [1, 3, 0.5, 2, 1, 0] + 5).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    return [(i, v, "w", "v", "p") for i, v in enumerate(vectors + odd + vectors[:3])]


def test_whitened_vectors_equal_plain_whitening(spark, rows):
    usable = whitening.usable_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), "embedding")
    fitted = whitening.fit(usable, "embedding", components=4)
    whitened = whitening.whiten(usable, "embedding", fitted)
    got = sorted(whitened.collect(), key=lambda r: r["vec_id"])
    kept = [r for r in rows if r[0] < 300 or r[0] > 305]
    assert [r["vec_id"] for r in got] == [r[0] for r in kept] and got[0]["place"] == "p"
    x = np.floor(64 * np.array([r[1] for r in kept]))
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ vectors[:, ::-1][:, :4] / values[::-1][:4] ** 0.5
    result = np.array([r["whitened"] for r in got])
    assert np.abs(result) == pytest.approx(np.abs(expected), abs=1e-8)
    assert fitted.explained == pytest.approx(values[::-1][:4] / values.sum(), rel=1e-9)
    assert [int(r["deviation"]) for r in got] == [int(((len(x) * v - x.sum(axis=0)) ** 2).sum()) for v in x]
    assert whitening.identity_error(whitened, fitted.n) < 1e-9


def test_large_entries_are_summed_exactly(spark):
    vectors = [[1e9, 1.0], [1e9 + 64, 3.0], [3e300, 0.0], [-3e300, 5.0]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    fitted = whitening.fit(df, "embedding")
    assert fitted.sums == [128 * 10**9 + 4096, 64 * 9] and len(fitted.explained) == 2
    assert whitening.whiten(df, "embedding", fitted).count() == 4


def test_equal_vectors_and_empty_tables_have_no_components(spark, rows):
    same = spark.createDataFrame([rows[0]] * 3, SCHEMA)
    fitted = whitening.fit(same, "embedding")
    assert fitted.explained == [] and [r["whitened"] for r in whitening.whiten(same, "embedding", fitted).collect()] == [[]] * 3
    assert whitening.fit(whitening.usable_vectors(same.where("false"), "embedding"), "embedding") is None
