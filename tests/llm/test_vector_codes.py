"""Vector codes against plain k-means rounds over all entries, with odd rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from ledgerlens.llm import queries
from ledgerlens.llm.vector_codes import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, x int"


def _plain(x: np.ndarray, parts: int = 16, entries: int = 64, rounds: int = 2):
    """Codes, errors and codebooks, with every distance computed in every round."""
    x = x.reshape(len(x), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()

    def nearest():
        squares = ((x[:, :, None] - books) ** 2).sum(axis=3)
        return squares.argmin(axis=2), squares.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        codes, _ = nearest()
        for p in range(parts):
            for e in range(books.shape[1]):
                if (codes[:, p] == e).any():
                    books[p, e] = x[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    return *nearest(), books


@pytest.mark.parametrize("count, spread", [(700, 1.0), (700, 0.01), (20, 1.0), (1, 1.0)])
def test_matches_plain_rounds(spark, count, spread):
    rng = np.random.default_rng(count)
    vectors = (rng.normal(size=(count, 32)) * spread).astype(np.float32)
    vectors[count // 2:] = vectors[: count - count // 2]  # copies
    odd = [None, [], [None] * 32, [math.nan] * 32, [0.0] * 31 + [math.inf], [0.5] * 16]
    rows = [(i, v, i % 3, 0) for i, v in enumerate(vectors.tolist())] + [(-i, v, None, 0) for i, v in enumerate(odd, 1)]
    found, books = vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(5))
    codes, errors, expected_books = _plain(np.floor(vectors.astype(float) * 256).astype(np.int64))
    assert (books == expected_books).all()
    got = {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in found.collect()}
    if count == 1:  # as many vectors of 16 numbers as of 32: the longer ones count
        assert len(got) == 1
    assert got == {i: (bytes(codes[i].tolist()), errors[i]) for i in range(count)}


def test_no_usable_vector(spark):
    for rows in ([], [(1, None, 1, 1), (2, [1.0] * 5, 1, 1)]):
        found, books = vector_codes(spark.createDataFrame(rows, SCHEMA))
        assert found.count() == 0 and books.size == 0


def test_query_sums_errors_by_label(spark, sf001):
    rows = queries.run_vector_codes(spark, sf001).collect()
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").orderBy("vec_id").collect()
    x = np.floor(np.array([r["embedding"] for r in table]) * 256).astype(np.int64)
    codes, errors, books = _plain(x)
    totals: dict = {}
    for r, error in zip(table, errors.tolist()):
        totals[r["label"]] = totals.get(r["label"], 0) + error
    digest = hashlib.sha256(",".join(str(v) for v in books.ravel()).encode()).hexdigest()
    assert sorted(map(tuple, rows)) == [
        (r["vec_id"], bytes(c.tolist()).hex(), e, totals[r["label"]], digest) for r, c, e in zip(table, codes, errors.tolist())]
