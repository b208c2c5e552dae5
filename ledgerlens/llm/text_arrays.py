"""Whole batches of text as flat numpy arrays: words, hashes and word runs.

A column of texts arrives from Spark as an Arrow array, whose UTF-8 bytes lie
in one buffer.  The functions here find words, hash them and hash every run
of k consecutive words with a fixed number of array passes over that buffer,
so no Python code runs per word or per character.

Both word definitions used by the operators can be decided byte by byte,
because every byte of a multi-byte UTF-8 character is 0x80 or above.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

U64 = np.uint64

# Texts handled in one set of arrays; a longer single text is handled whole.
SLICE_BYTES = 1 << 20
# Rows of one Arrow batch: a few MB of ordinary text, and still bounded when
# many of the texts are very long.
BATCH_ROWS = 512

_BYTE = np.arange(256)
# Everything but white space: words of [^\x20\x09-\x0D]+.
NOT_SPACE = (_BYTE != 0x20) & ((_BYTE < 0x09) | (_BYTE > 0x0D))
# Letters, digits and all non-ASCII characters of lower-cased text.
LETTER_DIGIT = (
    (_BYTE >= 0x80) | ((_BYTE >= 0x30) & (_BYTE <= 0x39)) | ((_BYTE >= 0x61) & (_BYTE <= 0x7A))
)
LOWER = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint8)


def mix64(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finalizer: a bijective, well-spread 64-bit mixer."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_CODE = mix64(np.arange(1, 257, dtype=U64))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, dtype=U64), _INVERSE: np.ones(1, dtype=U64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    if _powers[base].size < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, dtype=U64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs ``codes[start:end]``; equal runs hash equally.

    A polynomial hash read off one running sum: the run's part of the sum,
    divided by the power at which the run starts.
    """
    total = np.empty(codes.size + 1, dtype=U64)
    total[0] = 0
    np.cumsum(codes * _powers_of(_BASE, codes.size), out=total[1:])
    return mix64((total[ends] - total[starts]) * _powers_of(_INVERSE, codes.size + 1)[starts])


class Words(NamedTuple):
    """Words of several texts, in order.  Text i owns words bounds[i]:bounds[i+1]."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of the texts in one array, and where each text starts and ends.

    A null text is taken as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    return np.frombuffer(data, dtype=np.uint8)[at[0]: at[-1]], at - at[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``size`` bytes of text each."""
    _, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of the words, and the word bounds of each text."""
    inside = is_word[data]
    edge = np.zeros(data.size + 1, dtype=bool)
    edge[offsets] = True
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def find_words(texts: pa.Array, is_word: np.ndarray) -> Words:
    """Words of the texts with A-Z lower-cased, as hashes with their places."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, bounds = word_spans(data, offsets, is_word)
    return Words(run_hashes(_BYTE_CODE[data], starts, ends), bounds, starts, ends)


def run_starts(bounds: np.ndarray, k: int) -> np.ndarray:
    """Word indexes at which a run of ``k`` words of one text starts."""
    n = int(bounds[-1])
    text_end = np.repeat(bounds[1:], np.diff(bounds))
    return np.flatnonzero(np.arange(n) + k <= text_end)


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of k words, text after text, and the bounds of each text.

    A text with fewer words, but not none, has one run: all of its words.
    """
    counts = words.counts
    sizes = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    starts = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], sizes)
    ends = np.minimum(starts + k, np.repeat(words.bounds[1:], sizes))
    return run_hashes(words.hashes, starts, ends), bounds


def map_batches(df: DataFrame, convert: Callable[[pa.RecordBatch], Iterator[dict | pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``convert`` applied to every small slice of rows of ``df``, which has a column ``text``.

    ``convert`` yields dicts of columns in the order of ``schema``.  Slices
    hold about SLICE_BYTES of text, so memory does not depend on how rows
    are spread over partitions.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column("text")):
                for columns in convert(batch.slice(first, last - first)):
                    yield pa.RecordBatch.from_pydict(columns)

    return df.mapInArrow(run, schema)


def list_column(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Flat values cut into one list per row."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
