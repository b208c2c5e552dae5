"""Vectors compressed to one byte per part: the nearest entry of a learned codebook.

Vectors become integers and are cut into PARTS equal parts, each with a
codebook of its own, which k-means rounds improve.  Sums and distances are
integers, so the result depends on no order of rows.

A round seldom changes the nearest entry, so few distances are computed
again.  Each part keeps its closest entries, a lower bound of the distance to
each of them, and one bound for all others.  When entries move, bounds shrink
by as much; where the nearest entry stays below every bound it is still the
nearest, and only the other cases are searched, among the kept entries first.
How many are kept follows from how many the last round had to look at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.integer_vectors import integer_matrices
from ledgerlens.llm.storage import discard, saved

STEPS = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Entries whose bounds are kept in the first round, and the fewest in later ones.
FIRST_KEPT, LEAST_KEPT = 8, 2
# Distances of larger numbers would not fit 64 bits beside an entry's index.
_LARGEST = 2**22


def _integer_vectors(vectors: DataFrame, key: str, label: str, column: str) -> DataFrame:
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in integer_matrices(batch, column, STEPS, _LARGEST):
                if x.shape[1] % PARTS == 0:
                    ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1])
                    yield pa.RecordBatch.from_pydict({
                        "key": batch.column(key).take(pa.array(rows)), "label": batch.column(label).take(pa.array(rows)),
                        "size": pa.array(np.full(len(x), x.shape[1], dtype=np.int32)),
                        "x": pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32).ravel()))})

    types = [vectors.schema[c].dataType.simpleString() for c in (key, label)]
    return vectors.select(key, label, column).mapInArrow(
        convert, f"key {types[0]}, label {types[1]}, size int, x array<int>")


def _rounded_down(distances: np.ndarray) -> np.ndarray:
    """Half-precision numbers that are not above the distances."""
    with np.errstate(over="ignore"):
        half = np.minimum(distances, 65504).astype(np.float16)
    return np.where(half > distances, np.nextafter(half, np.float16(-np.inf)), half)


def _closest(x: np.ndarray, entries: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row of x its ``kept`` closest entries, bounds for those after the first and all others, and its squared distance."""
    count = len(entries)
    ranked = ((x[:, None] - entries) ** 2).sum(axis=2) * count + np.arange(count)  # ties go to the lower index
    ranked = np.partition(ranked, range(min(kept + 1, count)), axis=1)[:, : kept + 1]
    bounds = np.full((len(x), kept), np.inf)
    bounds[:, : ranked.shape[1] - 1] = np.sqrt(ranked[:, 1:] // count)
    order = np.zeros((len(x), kept), dtype=np.uint8)
    order[:, : ranked.shape[1]] = (ranked % count)[:, :kept]
    return order, _rounded_down(bounds), ranked[:, 0] // count


def _still_closest(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, order: np.ndarray, bounds: np.ndarray, kept: int):
    """The same as :func:`_closest` from the last round's order and bounds, and how many entries were in question."""
    bounds = bounds - np.column_stack([moved[order[:, 1:]], np.full(len(x), moved.max())]) - 1e-6
    squares = ((x - entries[order[:, 0]]) ** 2).sum(axis=1)
    unsure = np.sqrt(squares)[:, None] >= bounds
    reach = np.where(unsure.any(axis=1), bounds.shape[1] - unsure[:, ::-1].argmax(axis=1), 0)
    # Entries that are no longer kept count among the others.
    new_bounds = np.column_stack([bounds[:, : kept - 1], bounds[:, kept - 1:].min(axis=1)])
    new_order = order[:, :kept].copy()

    among = np.flatnonzero((reach > 0) & (reach < bounds.shape[1]))
    if among.size:
        candidates = order[among].astype(np.int64)
        ranked = np.sort(((x[among, None] - entries[candidates]) ** 2).sum(axis=2) * len(entries) + candidates, axis=1)
        exact = np.sqrt(ranked // len(entries))
        outer = np.minimum(bounds[among, -1], exact[:, kept] if kept < exact.shape[1] else np.inf)
        new_order[among] = (ranked % len(entries))[:, :kept]
        new_bounds[among] = np.column_stack([exact[:, 1:kept], outer])
        squares[among] = ranked[:, 0] // len(entries)
    new_bounds = _rounded_down(np.maximum(new_bounds, 0))
    everywhere = np.flatnonzero(reach == bounds.shape[1])
    if everywhere.size:
        new_order[everywhere], new_bounds[everywhere], squares[everywhere] = _closest(x[everywhere], entries, kept)
    return new_order, new_bounds, squares, reach


def _assigned(table: DataFrame, books: np.ndarray, moved: np.ndarray | None, kept: int) -> DataFrame:
    """``table`` with the closest entries of every part, their bounds and the summed squared distance."""
    parts, _, width = books.shape

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            x = batch.column("x").flatten().to_numpy().astype(np.int64).reshape(rows, parts, width)
            if moved is not None:
                before = [np.stack([np.frombuffer(v, dtype=t) for v in batch.column(c).to_pylist()]).reshape(rows, parts, -1)
                          for c, t in (("nearest", np.uint8), ("bounds", np.float16))] if rows else []
            if not rows:
                continue
            nearest, bounds = np.empty((rows, parts, kept), dtype=np.uint8), np.empty((rows, parts, kept), dtype=np.float16)
            error, reach = np.zeros(rows, dtype=np.int64), np.zeros((rows, parts), dtype=np.int32)
            for p in range(parts):
                if moved is None:
                    nearest[:, p], bounds[:, p], squares = _closest(x[:, p], books[p], kept)
                else:
                    nearest[:, p], bounds[:, p], squares, reach[:, p] = _still_closest(
                        x[:, p], books[p], moved[p], before[0][:, p], before[1][:, p].astype(np.float64), kept)
                error += squares
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "label": batch.column("label"), "x": batch.column("x"),
                "nearest": pa.array([v.tobytes() for v in nearest]), "bounds": pa.array([v.tobytes() for v in bounds]),
                "reach": pa.array(reach.max(axis=1)), "error": pa.array(error)})

    types = [table.schema[c].dataType.simpleString() for c in ("key", "label")]
    return table.mapInArrow(convert, f"key {types[0]}, label {types[1]}, x array<int>, nearest binary, bounds binary, reach int, error long")


def _moved_books(table: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it."""
    parts, count, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * count, width + 1), dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("x").flatten().to_numpy().reshape(-1, width)
            nearest = np.stack([np.frombuffer(v, dtype=np.uint8) for v in batch.column("nearest").to_pylist()])
            entry = (nearest.reshape(-1, parts, nearest.shape[1] // parts)[:, :, 0] + np.arange(parts) * count).ravel()
            totals[:, width] += np.bincount(entry, minlength=parts * count)
            for i in range(width):
                totals[:, i] += np.bincount(entry, x[:, i], minlength=parts * count).astype(np.int64)
        used = np.flatnonzero(totals[:, width])
        yield pa.RecordBatch.from_pydict({"entry": pa.array(used)} | {f"t{i}": pa.array(totals[used, i]) for i in range(width + 1)})

    names = [f"t{i}" for i in range(width + 1)]
    sums = table.select("x", "nearest").mapInArrow(add, "entry long, " + ", ".join(f"{t} long" for t in names)).groupBy("entry").agg(
        *[F.sum(F.col(t).cast("decimal(38,0)")).alias(t) for t in names])
    moved = books.reshape(parts * count, width).copy()
    for row in sums.collect():  # one row per codebook entry
        moved[row["entry"]] = [int(row[t]) // int(row[names[-1]]) for t in names[:-1]]
    return moved.reshape(books.shape)


def vector_codes(vectors: DataFrame, key: str = "vec_id", label: str = "label",
                 column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Rows (key, label, code, error) and the codebooks, indexed by part, entry and position.

    ``code`` has one byte per part, ``error`` is the squared distance to the
    entries it names.  Codebooks start as the vectors with the smallest keys,
    fewer than ENTRIES if there are fewer; null keys come last, and rows that share a key in
    order of their numbers.  Vectors are left out if they are null, hold
    an entry that is null, not finite or beyond 16,384, or have another length than
    most vectors with a length that PARTS divides.
    """
    table = saved(_integer_vectors(vectors, key, label, column))
    common = table.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else PARTS
    usable = table.where(F.col("size") == size).drop("size")
    first = usable.orderBy(F.asc_nulls_last("key"), "x").limit(ENTRIES).select("x").collect()
    books = np.array([r["x"] for r in first], dtype=np.int64).reshape(-1, PARTS, size // PARTS).swapaxes(0, 1)
    if not first:
        return usable.select(F.col("key").alias(key), F.col("label").alias(label), F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), books

    moved, kept, state = None, FIRST_KEPT, usable
    for _ in range(ROUNDS):
        before, state = table, saved(_assigned(state, books, moved, kept))
        discard(before)
        table = state
        if moved is not None:
            reach = state.agg(F.percentile_approx("reach", 0.9)).first()[0]
            kept = min(max(reach + 1, LEAST_KEPT), kept)
        after = _moved_books(state, books)
        moved = np.sqrt(((after - books) ** 2).sum(axis=2))
        books = after
    found = saved(_assigned(state, books, moved, 1).select(
        F.col("key").alias(key), F.col("label").alias(label), F.col("nearest").alias("code"), "error"))
    discard(state)
    return found, books
