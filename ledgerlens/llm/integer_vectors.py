"""Columns of number lists as integer matrices, for exact arithmetic on vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Rows of one matrix, so that sums of products stay exact in doubles.
MOST_ROWS = 4096
# Larger entries do not fit a 64-bit integer with room for differences.
LARGEST = 2**61


def integer_matrices(batch: pa.RecordBatch, column: str, scale: int, largest: int = LARGEST) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (rows of the batch, one integer vector each), one pair per vector length.

    An entry c becomes floor(scale * c).  Vectors that are null, empty, or hold
    an entry that is null, not finite or then not below ``largest`` are left out.
    """
    for first in range(0, batch.num_rows, MOST_ROWS):
        lists = batch.column(column).slice(first, MOST_ROWS)
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        entries = lists.flatten()
        missing = entries.is_null().to_numpy(zero_copy_only=False)
        entries = np.floor(entries.fill_null(0).to_numpy(zero_copy_only=False).astype(np.float64) * scale)
        bad = np.concatenate(([0], np.cumsum(missing | ~(np.abs(entries) < largest))))
        ends = np.cumsum(sizes)
        usable = (sizes > 0) & (bad[ends] == bad[ends - sizes])
        for size in np.unique(sizes[usable]):
            rows = np.flatnonzero(usable & (sizes == size))
            yield first + rows, entries[(ends[rows] - size)[:, None] + np.arange(size)].astype(np.int64)
