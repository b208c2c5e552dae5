"""License notices in documents, found by voting of word runs on diagonals.

Every pair of neighbouring words of every document is joined with the places
where the notices have that pair.  A notice that stands in the text at word p
puts all of its pairs on one diagonal, p = place in text - place in notice.
Counting the pairs per diagonal finds exact copies; where a copy has words
added or missing, its pairs lie on neighbouring diagonals, which are merged.
A diagonal with a single pair may be the rest of a short edited notice or
chance, so such diagonals are merged with and without their neighbours.
The span is then verified: short phrases must be there in full, longer notices
for the most part and without being stretched.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import saved
from ledgerlens.llm.text_arrays import (
    LETTER_DIGIT,
    find_words,
    map_batches,
    run_hashes,
    run_starts,
)

GRAM_WORDS = 2
# A notice counts from this share of its word pairs on, at most this much longer than written.
LEAST_COVERED = 0.75
MOST_STRETCHED = 1.25
# Diagonals this close belong to one copy with words added or missing.
DIAGONAL_GAP = 3


class Notice(NamedTuple):
    label: str
    words: str
    phrase: bool = False  # a phrase must match word for word


# Phrases that name a license, and sentences from the notices of common licenses.
NOTICES = (
    Notice("cc-by", "cc by", True),
    Notice("gpl", "general public license", True),
    Notice("reserved", "all rights reserved", True),
    Notice("apache", "licensed under the apache license version 2 0"),
    Notice("apache", "you may not use this file except in compliance with the license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("cc", "this work is licensed under a creative commons attribution license"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    Notice("mit", "released under the mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("mpl", "subject to the terms of the mozilla public license"),
)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word place and hash of every word pair, and the word counts of the rows."""
    words = find_words(texts, LETTER_DIGIT)
    starts = run_starts(words.bounds, GRAM_WORDS)
    row = np.searchsorted(words.bounds, starts, side="right") - 1
    return row, starts - words.bounds[row], run_hashes(words.hashes, starts, starts + GRAM_WORDS).view(np.int64), words.counts


def license_spans(documents: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Rows doc_id, text_key, n_words and ``spans``, one per document.

    ``spans`` has (label, phrase, first_word, last_word, covered) for every
    place where a notice stands, ordered by place.  Rows equal in doc_id and text are one
    document; ``text_key`` tells apart different texts under one doc_id.  A
    null or empty text has no words and no spans.
    """
    spark = documents.sparkSession
    row, place, gram, _ = _grams(pa.array([n.words for n in notices]))
    # A vote is the place's own bit, so that a pair found twice counts once.
    rows = [(r, p, 1 << p, g) for r, p, g in zip(row.tolist(), place.tolist(), gram.tolist())]
    # The word count of a document travels as a pair of its own, so that
    # documents without any hit stay in the result.
    counter = -1
    rows.append((counter, 0, 1, 0))
    places = spark.createDataFrame(rows, "notice int, place int, vote long, gram long")

    def convert(batch: pa.RecordBatch) -> Iterator[dict]:
        row, place, gram, counts = _grams(batch.column("text"))
        row = np.concatenate((row, np.arange(counts.size)))
        ids = batch.select(["doc_id", "text_key"]).take(pa.array(row))
        yield {
            "doc_id": ids.column("doc_id"), "text_key": ids.column("text_key"),
            "at": pa.array(np.concatenate((place, counts)).astype(np.int32)),
            "gram": pa.array(np.concatenate((gram, np.zeros(counts.size, dtype=np.int64)))),
        }

    grams = map_batches(documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), convert,
                        "doc_id long, text_key long, at int, gram long")
    key = ["doc_id", "text_key"]
    # The places are the few hundred word pairs of the notices.
    votes = saved(grams.join(F.broadcast(places), "gram").groupBy(
        *key, "notice", (F.col("at") - F.col("place")).alias("diagonal")
    ).agg(F.bit_or("vote").alias("votes"),
          F.min("at").alias("first"), F.max("at").alias("last")))

    lengths = F.array(*[F.lit(len(n.words.split()) - GRAM_WORDS + 1) for n in notices])
    phrases = F.array(*[F.lit(n.phrase) for n in notices])
    labels = F.array(*[F.lit(n.label) for n in notices])
    phrase, length = F.get(phrases, F.col("notice")), F.get(lengths, F.col("notice"))
    along = Window.partitionBy(*key, "notice").orderBy("diagonal")
    begins = phrase | (F.col("diagonal") - F.lag("diagonal").over(along) > DIAGONAL_GAP)
    # A single pair, such as "under the", would stretch a copy that stands without it.
    copies = votes.where((F.col("notice") == counter) | (F.bit_count("votes") > 1) | phrase).withColumn(
        "copy", F.sum(F.coalesce(begins.cast("int"), F.lit(1))).over(along)
    ).groupBy(*key, "notice", "copy").agg(
        F.bit_or("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"))
    merged = [F.struct(F.bit_or("votes").over(w).alias("votes"), F.min("first").over(w).alias("first"), F.max("last").over(w).alias("last"))
              for w in (along.rangeBetween(0, reach) for reach in range(1, DIAGONAL_GAP + 1))]
    edited = votes.where((F.col("notice") != counter) & ~phrase).withColumn("merged", F.array(*merged)).select(
        *key, "notice", F.explode("merged").alias("m")).select(
        *key, "notice", "m.*")
    covered = F.bit_count("votes") / length
    stands = (covered >= F.when(phrase, 1.0).otherwise(LEAST_COVERED)) & (
        F.col("last") - F.col("first") + 1 <= length * MOST_STRETCHED)
    # An edited copy counts where no other copy of the notice stands, and once.
    found = copies.select(*key, "notice", "votes", "first", "last", F.lit(0).alias("edited")).where((F.col("notice") == counter) | stands).union(
        edited.where(stands).select(*key, "notice", "votes", "first", "last", F.lit(1)))
    by_place = Window.partitionBy(*key, "notice").orderBy("first", "last", "edited", "votes")
    apart = F.col("first") > F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    best = Window.partitionBy(*key, "notice", "place").orderBy("edited", F.desc(F.bit_count("votes")), F.col("last") - F.col("first"), "first")
    copies = found.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(1))).withColumn(
        "place", F.sum("apart").over(by_place.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("rank", F.row_number().over(best)).where("edited = 0 or rank = 1")
    span = F.struct(
        F.col("first").alias("first_word"), (F.col("last") + GRAM_WORDS - 1).alias("last_word"),
        F.get(labels, F.col("notice")).alias("label"), phrase.alias("phrase"), covered.alias("covered"))
    return copies.groupBy(*key).agg(
        F.max(F.when(F.col("notice") == counter, F.col("last"))).cast("long").alias("n_words"),
        F.sort_array(F.collect_list(F.when(F.col("notice") != counter, span))).alias("spans"),
    )
