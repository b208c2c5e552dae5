"""Word counts and frequency scores of every document equal those counted word by word."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import pytest

from ledgerlens.llm.queries import run_text_probabilities

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def test_counts_and_frequency_scores_by_hand(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER)) + [None] for i, text in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(t for i, words in tokens.items() if not held_out[i] for t in words)
    total = sum(counts.values())
    smoothed = total + 0.5 * (len(counts) + 1)
    rows = run_text_probabilities(spark, sf001).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        words = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held_out[r["doc_id"]], len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / smoothed) for w in words))
        assert math.isfinite(r["score"]) and r["score"] < 0
