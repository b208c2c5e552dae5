"""Documents that hold passages of a benchmark, found by winnowed fingerprints.

A document is searched for every run of ``window`` consecutive words of a
benchmark item, or for the whole item where it is shorter.  Hashing all such
runs of a large corpus is the expensive way.  Winnowing keeps, of every
``window - k + 1`` consecutive k-word hashes, only the smallest.  Which hash that
is depends on these words alone, so a shared run of ``window`` words always leaves a
fingerprint that both sides keep.  Documents that share no fingerprint with
the benchmark are done; in the others each hit is extended to the exact runs
around it and the words they cover are counted.

Everything is a Spark SQL expression, join or aggregation.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import saved

WINDOW_WORDS = 13
GRAM_WORDS = 5
# A document is contaminated when benchmark passages cover one word in this many.
COVERED_ONE_IN = 20

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Letter and digit words of the text, with only A-Z lower-cased.

    ``lower`` is far faster than ``translate`` but also changes letters
    beyond ASCII, so it serves only texts that have none.
    """
    text = F.coalesce(text, F.lit(""))
    ascii_lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.regexp_extract_all(ascii_lower, F.lit(_WORD), 0)


def _run_hashes(words: Column, length: int) -> Column:
    """Hash of the ``length`` words from each place on, shorter at the end."""
    return F.transform(
        words, lambda word, i: F.xxhash64(F.lit(length), word, *[F.get(words, i + j) for j in range(1, length)])
    )


def fingerprints(words: Column, window: int) -> Column:
    """Winnowed hashes of a word array; equal runs of ``window`` words share one."""
    k = min(GRAM_WORDS, window)
    width = window - k + 1
    if width == 1:
        return F.array_distinct(_run_hashes(words, k))
    return F.array_distinct(F.flatten(F.transform(
        F.array(_run_hashes(words, k)),
        lambda grams: F.transform(grams, lambda gram, i: F.least(gram, *[F.get(grams, i + j) for j in range(1, width)])),
    )))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _runs(words: Column, length: int) -> Column:
    """(at, length, run) of every complete run of ``length`` words."""
    hashed = F.slice(_run_hashes(words, length), 1, F.greatest(F.size(words) - length + 1, F.lit(0)))
    return F.transform(hashed, lambda run, i: F.struct(i.alias("at"), F.lit(length).alias("length"), run.alias("run")))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: doc_id, text_key, n_words, n_hit, items (sorted ids) and contaminated.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  A null or wordless text has no words and no hits;
    benchmark rows without words or item_id are never found.  Rows equal in doc_id and
    text are one document; texts that differ under one doc_id are told apart
    by ``text_key``.  An empty benchmark contaminates nothing.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    key = ["doc_id", "text_key"]
    items = saved(
        benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
        .where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    )
    # At most ``window`` different lengths.
    lengths = sorted(row.length for row in items.select("length").distinct().collect())
    if not lengths:
        return documents.select(
            *key, F.size(words_of(F.col("text"))).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
            F.array().cast("array<string>").alias("items"), F.lit(False).alias("contaminated")
        ).distinct()

    def of_length(make) -> Column:
        choice = F.array().cast("array<bigint>") if make is fingerprints else None
        for length in lengths:
            case = F.col("length") == length
            choice = F.when(case, make(F.col("words"), length)) if choice is None else F.when(
                case, make(F.col("words"), length)).otherwise(choice)
        return choice

    wanted = items.select(F.explode(of_length(fingerprints)).alias("mark")).distinct().withColumn("found", F.lit(1))
    marked = documents.select(*key, F.explode(_bound(
        words_of(F.col("text")),
        lambda words: F.transform(
            F.array_append(F.flatten(F.array(*[fingerprints(words, n) for n in lengths])), F.lit(None).cast("bigint")),
            lambda mark: F.struct(F.size(words).alias("n_words"), mark.alias("mark"))),
    )).alias("m")).select(*key, "m.*")
    counted = saved(marked.join(wanted, "mark", "left").groupBy(*key).agg(
        F.max("n_words").cast("long").alias("n_words"), F.max("found").alias("found")))

    suspects = documents.join(
        counted.where("found = 1").select(F.col("doc_id").alias("id"), F.col("text_key").alias("tk")),
        F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("tk")), "left_semi",
    )
    passages = items.select("item_id", F.explode(of_length(_runs)).alias("r")).select("item_id", "r.length", "r.run").distinct()
    hits = suspects.select(*key, F.explode(_bound(
        words_of(F.col("text")), lambda words: F.flatten(F.array(*[_runs(words, n) for n in lengths]))
    )).alias("r")).select(*key, "r.*").join(passages, ["length", "run"])
    hits = saved(hits.groupBy(*key, "at", "length").agg(F.collect_set("item_id").alias("found_items")))

    # Words covered by the runs: each adds what lies past the furthest end before it.
    earlier = Window.partitionBy(*key).orderBy("at", "length").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(F.max(F.col("at") + F.col("length")).over(earlier), F.lit(0))
    covered = hits.withColumn("fresh", F.greatest(F.col("at") + F.col("length") - F.greatest("at", reach), F.lit(0)))
    covered = covered.groupBy(*key).agg(
        F.sum("fresh").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("found_items")))).alias("items"),
    ).select(F.col("doc_id").alias("id"), F.col("text_key").alias("tk"), "n_hit", "items")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return counted.join(
        covered, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("tk")), "left"
    ).select(
        *key, "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (COVERED_ONE_IN * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that benchmark passages do not contaminate."""
    found = benchmark_overlap(documents, benchmark).where("contaminated").select("doc_id", "text_key")
    return documents.join(
        found, documents["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(documents["text"]) == found["text_key"]), "left_anti")
