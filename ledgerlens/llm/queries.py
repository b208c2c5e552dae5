"""The corpus operators applied to the tables of a data folder.

Each function takes (spark, data_dir), runs one operator over its whole table
with production parameters and returns one row per document, conversation or
finding.  Long outputs such as token lists are returned as counts and
digests, so that results of two runs can be compared cheaply.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    chat_format,
    decontamination,
    language_profiles,
    license_scan,
    log_bilinear,
    near_duplicates,
    page_text,
    piece_tokens,
    quality_neighbours,
    quality_rules,
    repeated_passages,
    vector_codes,
    whitening,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _fold(doc_id: str = "doc_id") -> Column:
    """One of five folds of the documents, fixed by the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside fold 0."""
    documents = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(_fold() != 0)
    scores = quality_neighbours.quality_scores(documents, quality_neighbours.fit(documents, labels))
    return scores.select("doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def run_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from labels outside fold 0."""
    documents = _table(spark, data_dir, "documents")
    profiles = language_profiles.learn_profiles(documents.where(_fold() != 0))
    return language_profiles.identified(documents, profiles).select(
        "doc_id", (_fold() == 0).alias("held_out"), "lang_pred", "score")


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind the quality rules and whether each document is kept."""
    return quality_rules.quality_verdicts(_table(spark, data_dir, "documents")).drop("text_key")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-identical documents of each document, and the one kept per group."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def run_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each document and whether they contaminate it."""
    found = decontamination.benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _digest(F.array_join("items", ",")).alias("items_sha256"), "contaminated")


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in each document, with the best coverage as score."""
    phrases = F.filter("spans", lambda s: s["phrase"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    starts = F.transform(phrases, lambda s: s["first_word"])
    return license_scan.license_spans(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"))


def run_piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them.

    The model is piece_bpe_32k.model in the folder named by TOKENIZER_DIR.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    tokens = piece_tokens.decoded(piece_tokens.encoded(_table(spark, data_dir, "documents"), model_file), model_file)
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.concat_ws(",", F.col("token_ids").cast("array<string>"))).alias("ids_sha256"),
        _digest(F.col("text")).alias("decoded_sha256"))


def formatted_summary(conversations: DataFrame) -> DataFrame:
    """Turns and learned text of each conversation, read back from its formatted string."""
    turns = chat_format.turns_of(F.col("formatted"))
    return chat_format.format_conversations(conversations).select(
        "conv_id", turns.alias("turns"), F.char_length("formatted").cast("long").alias("formatted_chars"),
        chat_format.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    ).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        _digest(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), _digest(F.col("learned")).alias("loss_sha256"),
        "formatted_chars")


def run_text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from the texts outside fold 1."""
    documents = _table(spark, data_dir, "documents")
    found = log_bilinear.text_probabilities(documents, documents.where(_fold() != 1))
    return found.withColumn("held_out", _fold() == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share with an earlier document, which keeps them."""
    return repeated_passages.repeated_passages(_table(spark, data_dir, "documents"))


def run_whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every embedding on the eight main components, each of variance one.

    ``deviation`` is null where it does not fit 64 bits.
    """
    embeddings = _table(spark, data_dir, "embeddings")
    found = whitening.whitened(embeddings, whitening.main_components(embeddings))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def run_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return page_text.main_texts(_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def run_vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One byte per part of every embedding, its error, the error of its label and a digest of the codebooks."""
    found, books = vector_codes.vector_codes(_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = found.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return found.join(labels, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
