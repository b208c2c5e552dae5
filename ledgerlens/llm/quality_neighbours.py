"""Document quality by the votes of its nearest labelled neighbours.

Texts become counts of hashed byte pairs and triples, and these become
latent-semantic vectors: projections on the leading singular directions of
the labelled sample.  The labelled vectors, a bounded number, go to every
executor.  There each block of documents is compared with all of them by one
matrix product, and the nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text_arrays import map_batches, text_bytes

SAMPLE_DOCUMENTS = 4000  # labelled documents that the model is fitted on, at most
DIMENSIONS = 48
NEIGHBOURS = 15
_FEATURES = 2048
_OCTAVES = 12


class Neighbours(NamedTuple):
    directions: np.ndarray  # features x dimensions
    vectors: np.ndarray  # labelled documents x dimensions, unit length
    labels: np.ndarray


def _features(texts: pa.Array) -> np.ndarray:
    """One row per text, made of square roots of shares.

    First the shares of its hashed byte pairs and triples.  Then its
    spectrum: how much of the text is made of runs that take a half, a
    quarter, an eighth and so on of it.  Looping text shows there in any language.
    """
    data, offsets = text_bytes(texts)
    n = len(texts)
    row = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.zeros(n * _FEATURES)
    code = data.astype(np.uint32)
    for length in (2, 3):
        code = (code[:-1] << np.uint32(8)) | data[length - 1:]
        inside = row[: code.size] == row[length - 1:]
        slot = ((code + np.uint32(length << 24)) * np.uint32(0x9E3779B1)) >> np.uint32(21)
        counts += np.bincount(row[: code.size][inside] * _FEATURES + slot[inside], minlength=counts.size)
        if not code.size:
            break
    counts = counts.reshape(n, _FEATURES)
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    octave = np.minimum(-np.log2(np.maximum(shares, 2.0 ** -_OCTAVES)), _OCTAVES - 1).astype(np.int64)
    spectrum = np.bincount((np.arange(n)[:, None] * _OCTAVES + octave).ravel(), weights=shares.ravel(), minlength=n * _OCTAVES)
    return np.sqrt(np.hstack((shares, spectrum.reshape(n, _OCTAVES)))).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Neighbours:
    """The model from ``documents`` (doc_id, text) and ``labels`` (doc_id, quality).

    Uses at most ``sample`` labelled documents, picked by a hash of doc_id.
    Repeated labels of a document are averaged; null ones are ignored.
    """
    chosen = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        F.avg("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def convert(batch: pa.RecordBatch) -> Iterator[dict]:
        rows = _features(batch.column("text"))
        yield {"quality": batch.column("quality"), "features": pa.array([r.tobytes() for r in rows], pa.binary())}

    # At most ``sample`` rows, so broadcasting them is safe at any scale.
    labelled = documents.where("length(text) > 0")
    rows = map_batches(
        labelled.join(F.broadcast(chosen), "doc_id").select("quality", "text"), convert, "quality double, features binary"
    ).limit(sample).collect()
    if not rows:
        return Neighbours(np.zeros((_FEATURES + _OCTAVES, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    features = np.stack([np.frombuffer(r["features"], dtype=np.float32) for r in rows])
    _, directions = np.linalg.eigh(features.T @ features)
    directions = np.ascontiguousarray(directions[:, ::-1][:, :DIMENSIONS])
    return Neighbours(directions, _unit(features @ directions), np.array([r["quality"] for r in rows]))


def quality_scores(documents: DataFrame, model: Neighbours) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) for every row of ``documents``.

    A null or empty text scores 0; without labelled documents all score 0.
    """
    k = min(NEIGHBOURS, model.labels.size)

    def convert(batch: pa.RecordBatch) -> Iterator[dict]:
        score = np.zeros(batch.num_rows)
        if k:
            alike = _unit(_features(batch.column("text")) @ model.directions) @ model.vectors.T
            near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(alike, near, axis=1), 0).astype(np.float64)
            score = (weight * model.labels[near]).sum(axis=1) / np.maximum(weight.sum(axis=1), 1e-12)
        yield {"doc_id": batch.column("doc_id"), "score": pa.array(np.clip(score, 0, 1))}

    return map_batches(documents.select("doc_id", "text"), convert, "doc_id long, score double")
