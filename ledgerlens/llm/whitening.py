"""Whitening of embeddings: coordinates on their main components, each of variance one.

Entries are counted in steps of 1/STEPS, so the scatter matrix of all vectors
is a matrix of integers that Spark sums without rounding, in any order.  Its
size depends on the number of dimensions only.  The main components come from
its exact characteristic polynomial (see :mod:`ledgerlens.llm.exact_spectrum`).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.exact_spectrum import largest_components
from ledgerlens.llm.integer_vectors import integer_matrices
from ledgerlens.llm.storage import saved

STEPS = 1024
# Digits are small enough that a product of MOST_ROWS rows is exact in doubles.
_DIGIT_BITS = 20
# Batches of products that 64-bit sums can take.
_MOST_BATCHES = 1024


class Components(NamedTuple):
    """Main components of a set of integer vectors."""

    n: int
    sums: np.ndarray  # of every dimension, as Python integers
    shares: np.ndarray  # of the total variance
    vectors: np.ndarray  # one unit vector per row
    deviations: np.ndarray  # standard deviation along each component
    identity_error: float


def _digits(x: np.ndarray) -> list[np.ndarray]:
    """Integers as sums of digits * 2^(_DIGIT_BITS * position), with digits around zero."""
    half, digits = 1 << (_DIGIT_BITS - 1), []
    while not digits or x.any():
        digit = ((x + half) & (2 * half - 1)) - half
        digits.append(digit.astype(np.float64))
        x = (x - digit) >> _DIGIT_BITS
    return digits


def _products(vectors: DataFrame, column: str) -> DataFrame:
    """Rows (size, i, j, shift, total): sums of products of entries i and j, in units of 2^shift.

    Entry 0 is a one put before each vector, so that counts and sums are products too.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for (size, shift), total in totals.items():
                i, j = np.nonzero(np.triu(total))
                yield pa.RecordBatch.from_pydict({
                    "size": pa.array(np.full(i.size, size)), "i": pa.array(i), "j": pa.array(j),
                    "shift": pa.array(np.full(i.size, shift)), "total": pa.array(total[i, j])})
            totals.clear()

        for count, batch in enumerate(batches):
            for _, x in integer_matrices(batch, column, STEPS):
                size = x.shape[1]
                digits = _digits(np.column_stack([np.ones(len(x), dtype=np.int64), x]))
                for a, left in enumerate(digits):
                    for b, right in enumerate(digits):
                        product = (left.T @ right).astype(np.int64)
                        key = size, (a + b) * _DIGIT_BITS
                        totals[key] = totals[key] + product if key in totals else product
            if count % _MOST_BATCHES == _MOST_BATCHES - 1:
                yield from flush()
        yield from flush()

    return vectors.select(column).mapInArrow(multiply, "size long, i long, j long, shift long, total long").groupBy(
        "size", "i", "j", "shift").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))


def main_components(vectors: DataFrame, column: str = "embedding", most: int = 8) -> Components | None:
    """The ``most`` components with the largest variance over all usable vectors.

    If lengths differ, the most frequent length counts (of several, the
    longest) and other vectors are unusable.  None if no vector is usable.
    """
    products = saved(_products(vectors, column))
    counts = products.where("i = 0 and j = 0").groupBy("size").agg(F.sum("total").alias("n"))
    common = counts.orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return None
    size = common["size"]
    both = np.zeros((size + 1, size + 1), dtype=object)
    for row in products.where(F.col("size") == size).collect():  # one row per pair of dimensions
        both[row["i"], row["j"]] += int(row["total"]) << row["shift"]
    both = np.triu(both) + np.triu(both, 1).T
    n, sums = both[0, 0], both[0, 1:]
    scatter = n * both[1:, 1:] - np.outer(sums, sums)
    shares, axes = largest_components(scatter, most)
    covariance = np.array([[x / n**2 for x in row] for row in scatter])
    deviations = np.sqrt(shares * np.trace(covariance))
    identity = axes @ covariance @ axes.T / np.outer(deviations, deviations)
    error = float(np.abs(identity - np.eye(len(shares))).max(initial=0.0))
    return Components(n, sums, shares, axes, deviations, error)


def _squared_lengths(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """Exact sum over dimensions of (n x - sums)^2 for every row of x."""
    if 2 * n * int(np.abs(x).max()) >= 2**52 or max(map(abs, sums)) >= 2**51:
        return ((n * x.astype(object) - sums) ** 2).sum(axis=1).tolist()
    apart = n * x - sums.astype(np.int64)
    high, low = apart >> 26, apart & (2**26 - 1)
    parts = ((high * high).sum(axis=1), (high * low).sum(axis=1), (low * low).sum(axis=1))
    return [(h << 52) + (m << 27) + s for h, m, s in zip(*(p.tolist() for p in parts))]


def whitened(vectors: DataFrame, components: Components | None, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    ``deviation`` is the squared distance to the mean times n^2, an exact
    integer; ``whitened`` is the coordinate; ``explained`` the component's
    share of the variance; ``identity_error`` how far the covariance of the
    coordinates is from the identity matrix.  Vectors that are null or hold a
    null or non-finite entry give no rows, nor do components without
    variance, as in a table of one vector or equal ones.  Repeated rows count each time.
    """
    key_type = vectors.schema[key].dataType.simpleString()
    schema = (f"{key} {key_type}, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    if components is None:
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums, shares, axes, deviations, error = components
    mean = np.array([s / n for s in sums])
    most = len(shares)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in integer_matrices(batch, column, STEPS):
                if x.shape[1] != len(mean):
                    continue
                squares = _squared_lengths(x, n, sums)
                values = (x - mean) @ axes.T / deviations
                yield pa.RecordBatch.from_pydict({
                    key: batch.column(key).take(pa.array(np.repeat(rows, most))),
                    "component": pa.array(np.tile(np.arange(1, most + 1, dtype=np.int32), len(rows))),
                    "n": pa.array(np.full(len(rows) * most, n)),
                    "deviation": pa.array(squares, pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(len(rows)), most))),
                    "whitened": pa.array(values.ravel()),
                    "explained": pa.array(np.tile(shares, len(rows))),
                    "identity_error": pa.array(np.full(len(rows) * most, error)),
                })

    return vectors.select(key, column).mapInArrow(convert, schema)
