"""Language identification by rank-order profiles of character n-grams.

A profile is the list of a language's most frequent n-grams, best first.  A
document gets the same kind of list, and the distance to a profile is how far
out of place its n-grams are there, summed; one that the profile lacks
counts as its full length.  The nearest profile names the language.

N-grams are runs of one to three UTF-8 bytes of the lower-cased text, in
which everything but letters is a space, hashed into 65,536 slots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text_arrays import LOWER, map_batches, slices, text_bytes

PROFILE_GRAMS = 300
LONGEST_GRAM = 3
UNDETERMINED = "und"

_SLOTS = 1 << 16
_BYTE = np.arange(256)
_LETTERS = np.where(((_BYTE >= 0x61) & (_BYTE <= 0x7A)) | (_BYTE >= 0x80), _BYTE, 0x20).astype(np.uint32)


def _gram_slots(text: np.ndarray) -> np.ndarray:
    """Slots of all n-grams of one or more texts, without those of spaces only."""
    grams, code = [], np.zeros(text.size, dtype=np.uint32)
    blank = 0
    for n in range(1, LONGEST_GRAM + 1):
        code = (code[: text.size - n + 1] << np.uint32(8)) | text[n - 1:]
        blank = blank << 8 | 0x20
        grams.append(((code[code != blank] + np.uint32(n << 24)) * np.uint32(0x9E3779B1)) >> np.uint32(16))
        if code.size <= 1:
            break
    return np.concatenate(grams)


def gram_counts(labelled: DataFrame) -> DataFrame:
    """Rows (lang, gram, n): how often each n-gram slot occurs per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, total in totals.items():
                grams = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * grams.size, pa.string()), "gram": pa.array(grams.astype(np.int32)), "n": pa.array(total[grams])})
            totals.clear()

        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                texts = batch.column("text").filter(pa.compute.equal(batch.column("lang"), lang))
                total = totals.setdefault(lang, np.zeros(_SLOTS, dtype=np.int64))
                for first, last in slices(texts):
                    data, _ = text_bytes(texts.slice(first, last - first))
                    if data.size:
                        total += np.bincount(_gram_slots(_LETTERS[LOWER[data]]), minlength=_SLOTS)
                if len(totals) >= 100:  # many labels: hand on what is counted so far
                    yield from flush()
        yield from flush()

    return labelled.select("lang", "text").mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_profiles(labelled: DataFrame) -> dict[str, list[int]]:
    """The PROFILE_GRAMS most frequent n-grams of each language, from all rows with text and lang."""
    ranked = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")  # at most _SLOTS rows a language
    rows = gram_counts(labelled.where("lang is not null and text is not null")).withColumn("rank", F.row_number().over(ranked)).where(
        F.col("rank") <= PROFILE_GRAMS).orderBy("lang", "rank").collect()
    profiles: dict[str, list[int]] = {}
    for row in rows:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identified(documents: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """doc_id, lang_pred and score for every row of ``documents``.

    ``score`` is 1 for a document ranked exactly like its language's profile
    and 0 for one that shares nothing with it.  Texts that are null or have no letter are
    ``und`` with score 0, and so is everything when there is no profile.
    Equally near languages resolve to the first by name.
    """
    languages = sorted(profiles)
    # All profiles in one list by n-gram; those of slot g lie between starts[g] and starts[g + 1].
    listed = np.concatenate([np.empty(0, dtype=np.int64), *[profiles[lang] for lang in languages]]).astype(np.int64)
    order = np.argsort(listed, kind="stable")
    starts = np.searchsorted(listed[order], np.arange(_SLOTS + 1))
    language = np.repeat(np.arange(len(languages)), [len(profiles[lang]) for lang in languages])[order]
    place = np.concatenate([np.empty(0, dtype=np.int64), *[np.arange(len(profiles[lang])) for lang in languages]])[order].astype(np.int64)

    def nearest(text: np.ndarray) -> tuple[str, float]:
        letters = text[text != 0x20]
        if not languages or not letters.size:
            return UNDETERMINED, 0.0
        if letters.min() >= 0x80 and not any(c.isalpha() for c in text.astype(np.uint8).tobytes().decode("utf-8", "replace")):
            return UNDETERMINED, 0.0
        counts = np.bincount(_gram_slots(text), minlength=_SLOTS)
        grams = np.flatnonzero(counts)
        if grams.size > PROFILE_GRAMS:  # more may tie with the last; the sort below settles it
            least = np.partition(counts[grams], grams.size - PROFILE_GRAMS)[grams.size - PROFILE_GRAMS]
            grams = grams[counts[grams] >= least]
        grams = grams[np.argsort(-counts[grams], kind="stable")][:PROFILE_GRAMS]
        count = starts[grams + 1] - starts[grams]
        here = np.repeat(np.arange(grams.size), count)
        found = np.arange(here.size) + np.repeat(starts[grams] - np.cumsum(count) + count, count)
        nearer = PROFILE_GRAMS - np.abs(place[found] - here)
        apart = PROFILE_GRAMS * grams.size - np.bincount(language[found], nearer, minlength=len(languages)).astype(np.int64)
        best = int(apart.argmin())
        return languages[best], 1.0 - float(apart[best]) / (PROFILE_GRAMS * grams.size)

    def convert(batch: pa.RecordBatch) -> Iterator[dict]:
        data, offsets = text_bytes(batch.column("text"))
        letters = _LETTERS[LOWER[data]]
        found = [nearest(letters[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        yield {"doc_id": batch.column("doc_id"), "lang_pred": pa.array([f[0] for f in found], pa.string()),
               "score": pa.array([f[1] for f in found], pa.float64())}

    return map_batches(documents.select("doc_id", "text"), convert, "doc_id long, lang_pred string, score double")
