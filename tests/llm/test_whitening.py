"""Whitened embeddings against plain formulas, with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.exact_spectrum import characteristic_polynomial, largest_components, roots_above
from ledgerlens.llm.whitening import _squared_lengths, main_components, whitened

SCHEMA = "vec_id long, embedding array<float>, n int"


def _rows(spark, vectors, parts=3):
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], SCHEMA).repartition(parts)


def test_polynomial_and_roots_are_exact():
    matrix = np.array([[4, 1, 0], [1, 3, 0], [0, 0, 3]], dtype=object)  # 3 and (7 +- sqrt 5) / 2
    polynomial = characteristic_polynomial(matrix)
    assert polynomial == [1, -10, 32, -33]
    assert [roots_above(polynomial, p, 2) for p in (9, 10, 12, 18, 19)] == [3, 2, 1, 1, 0]  # quarters


def test_equal_eigenvalues_get_vectors_at_right_angles():
    shares, axes = largest_components(np.diag([5, 5, 5, 2, 0]).astype(object), 8)
    assert shares.tolist() == pytest.approx([5 / 17, 5 / 17, 5 / 17, 2 / 17])
    assert np.abs(axes @ axes.T - np.eye(4)).max() < 1e-15


def test_large_numbers_stay_exact():
    x = np.array([[2**40, -3], [7, 2**20]])
    for n in (3, 10**9):
        sums = np.array([12345, -678], dtype=object)
        assert _squared_lengths(x, n, sums) == [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]


def test_matches_plain_formulas(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 12)) * np.arange(1, 13) + 7).astype(np.float32)
    vectors[1] = vectors[0]
    odd = [None, [], [None] * 12, [math.nan] + [0.0] * 11, [math.inf] * 12, [1.0] * 5]
    table = _rows(spark, [*vectors.tolist(), *odd])
    rows = whitened(table, main_components(table)).collect()
    assert len(rows) == 300 * 8

    x = np.floor(vectors.astype(float) * 1024) + 100_000
    covariance = np.cov(x.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    got = np.zeros((300, 8))
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == 300
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum())
        assert int(r["deviation"]) == sum((300 * int(c) - int(s)) ** 2 for c, s in zip(x[r["vec_id"]], x.sum(axis=0)))
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    signs = np.sign((got * expected).sum(axis=0))
    assert np.abs(got * signs - expected).max() < 1e-6
    measured = np.abs(np.cov(got.T, bias=True) - np.eye(8)).max()
    assert measured < 1e-9 and rows[0]["identity_error"] < 1e-9


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_tables_without_variance_give_no_rows(spark, vectors):
    table = _rows(spark, vectors, 1)
    assert whitened(table, main_components(table)).count() == 0


def test_very_large_entries(spark):
    table = _rows(spark, [[1e12, 0.0], [-1e12, 1.0], [1e30, 0.0]])
    rows = whitened(table, main_components(table)).where(F.col("component") == 1).orderBy("vec_id").collect()
    assert [abs(r["whitened"]) for r in rows] == pytest.approx([1.0, 1.0])
