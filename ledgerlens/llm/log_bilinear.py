"""Text probability under a log-bilinear neural language model.

The most frequent words are classes of their own; every other word, however
large the vocabulary, belongs to the class of its ending, inside which its
probability is its smoothed share.  Every class has vectors, so rare and new words
are predicted from context too and are context themselves.  A word is predicted
from the two before it: their vectors, weighted by position, are summed and multiplied with the
word's own vector.  Since the sum is taken before the exponential, the
normaliser of every context pair comes from one matrix product, and so do all
word scores, which makes the probabilities properly normalised at the price of
a table lookup.

Training covers every training text.  Texts are dealt by hash into parts of a
fixed expected size, so the model does not depend on how files are split.  Each
task runs noise-contrastive estimation in numpy over one part from a common
start; the parameters are averaged by Spark, weighted by tokens, and are the
start of the next round.  Word counts are exact and cover
the whole corpus.  The most frequent words, a bounded number, travel to all tasks;
the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import discard, saved
from ledgerlens.llm.text_arrays import LOWER, NOT_SPACE, U64, find_words, list_column, map_batches, mix64, text_bytes

ENDINGS = 511
ENDING_BYTES = 3
CLASSES = 1536  # the start mark, the endings and the most frequent tokens
DIMENSIONS = 16
SHARED_WORDS = 1 << 20  # words whose counts every task holds
NOISE = 32
BATCH = 4096
LEARNING_RATE = 0.1
ROUNDS = 2
PART_TOKENS = 1 << 21  # expected size of a training part

_END = 0x1D872B41A5C3E96F  # the token that ends every text, in place of a word hash
_START, _OWN = 0, ENDINGS + 1  # classes 1 to ENDINGS are endings, then come single words


class Counts(NamedTuple):
    """The most frequent tokens, ordered by hash, and totals over all training tokens."""

    hashes: np.ndarray  # sorted
    counts: np.ndarray
    classes: np.ndarray
    class_counts: np.ndarray
    log_sizes: np.ndarray  # log10 of the smoothed size of each ending's class, 0 for single words
    tokens: int
    distinct: int


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with the end token after each text, the classes of their endings, and the bounds of the texts."""
    words = find_words(texts, NOT_SPACE)
    data, last = LOWER[text_bytes(texts)[0]], np.zeros(words.hashes.size, dtype=U64)
    for i in range(1, ENDING_BYTES + 1):
        there = words.ends - i >= words.starts
        last[there] = (last[there] << U64(8)) | data[words.ends[there] - i]
    ending = (mix64(last + U64(1)) % U64(ENDINGS)).astype(np.int32) + 1
    ends = words.bounds[1:]
    return np.insert(words.hashes.view(np.int64), ends, _END), np.insert(ending, ends, 1), words.bounds + np.arange(words.bounds.size)


def _token_counts(documents: DataFrame) -> DataFrame:
    def convert(batch: pa.RecordBatch) -> Iterator[dict]:
        token, ending, _ = _tokens(batch.column("text"))
        token, first, n = np.unique(token, return_index=True, return_counts=True)
        yield {"token": pa.array(token), "ending": pa.array(ending[first]), "n": pa.array(n)}

    return map_batches(documents.select("text"), convert, "token long, ending int, n long").groupBy("token", "ending").agg(F.sum("n").alias("n"))


def _shared_counts(counted: DataFrame) -> Counts:
    tokens, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Words by the number of binary digits of their count: at most 64 rows, and
    # the highest groups that fit are taken whole, without sorting the vocabulary.
    digits = F.length(F.bin("n"))
    held, least = 0, 65
    for row in sorted(counted.groupBy(digits.alias("digits")).count().collect(), key=lambda r: -r["digits"]):
        held += row["count"]
        if held > SHARED_WORDS:
            break
        least = row["digits"]
    top = counted.where(digits >= least).toArrow()
    hashes, counts, classes = (top.column(c).to_numpy().astype(np.int64) for c in ("token", "n", "ending"))
    sizes = np.zeros((2, CLASSES))  # tokens and different words of each class
    for row in counted.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sizes[:, row["ending"]] = row["n"], row["words"]
    own = np.lexsort((hashes, -counts))[: CLASSES - _OWN]
    np.subtract.at(sizes[0], classes[own], counts[own])
    np.subtract.at(sizes[1], classes[own], 1)
    log_sizes = np.log10(sizes[0] + 0.5 * (sizes[1] + 1))
    log_sizes[_OWN:] = 0
    classes[own] = _OWN + np.arange(own.size)
    sizes[0, classes[own]] = counts[own]
    order = np.argsort(hashes)
    return Counts(hashes[order], counts[order], classes[order].astype(np.int32), sizes[0], log_sizes, tokens, distinct)


def _looked_up(c: Counts, token: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class and count of each token; the count is 0 where it isn't among the shared ones."""
    if not c.hashes.size:
        return ending, np.zeros(token.size, dtype=np.int64)
    different, which = np.unique(token, return_inverse=True)  # sorted look-ups are far faster
    at = np.minimum(np.searchsorted(c.hashes, different), c.hashes.size - 1)
    here = c.hashes[at] == different
    return np.where(here[which], c.classes[at][which], ending), np.where(here, c.counts[at], 0)[which]


def _contexts(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes one and two tokens earlier, the start mark before a text."""
    one, two = np.empty_like(classes), np.empty_like(classes)
    one[1:], two[2:] = classes[:-1], classes[:-2]
    one[bounds[:-1]] = two[bounds[:-1]] = _START
    second = bounds[:-1] + 1
    two[second[second < bounds[1:]]] = _START
    return one, two


class Model(NamedTuple):
    """Context vectors, word vectors, biases and position weights."""

    context: np.ndarray
    word: np.ndarray
    bias: np.ndarray
    position: np.ndarray


def _flat(model: Model) -> np.ndarray:
    return np.concatenate([p.ravel() for p in model])


def _from_flat(flat: np.ndarray) -> Model:
    shapes = (CLASSES, DIMENSIONS), (CLASSES, DIMENSIONS), (CLASSES,), (2, DIMENSIONS)
    parts = np.split(flat, np.cumsum([int(np.prod(s)) for s in shapes])[:-1])
    return Model(*(part.reshape(s).copy() for part, s in zip(parts, shapes)))


def _start_model(class_counts: np.ndarray) -> Model:
    """Small fixed random vectors around the plain word frequencies."""
    random = np.random.default_rng(7)
    shares = (class_counts + 0.5) / (class_counts + 0.5).sum()
    return Model(random.normal(0, 0.1, (CLASSES, DIMENSIONS)), random.normal(0, 0.1, (CLASSES, DIMENSIONS)),
                 np.log(shares), np.ones((2, DIMENSIONS)))


class _Trainer:
    """Noise-contrastive estimation with per-parameter step sizes."""

    def __init__(self, start: np.ndarray, noise: np.ndarray, rate: float):
        self.model, self.noise, self.rate = _from_flat(start), noise, rate
        self.squares = Model(*(np.full_like(p, 1e-3) for p in self.model))
        self.random = np.random.default_rng(11)
        self.tokens = 0

    def learn(self, target: np.ndarray, one: np.ndarray, two: np.ndarray) -> None:
        m = self.model
        self.tokens += target.size
        noise = self.random.choice(CLASSES, NOISE, p=self.noise)
        first, second = m.context[one], m.context[two]
        near = first * m.position[0] + second * m.position[1]
        offset = np.log(NOISE * self.noise)
        true = 1 / (1 + np.exp(offset[target] - m.bias[target] - (near * m.word[target]).sum(axis=1)))
        false = 1 / (1 + np.exp(offset[noise] - m.bias[noise] - near @ m.word[noise].T))
        up = 1 - true
        pull = up[:, None] * m.word[target] - false @ m.word[noise]
        self._step(Model(
            _summed(one, pull * m.position[0]) + _summed(two, pull * m.position[1]),
            _summed(target, up[:, None] * near) - _summed(noise, false.T @ near),
            np.bincount(target, up, CLASSES) - np.bincount(noise, false.sum(axis=0), CLASSES),
            np.stack(((pull * first).sum(axis=0), (pull * second).sum(axis=0))),
        ), target.size)

    def _step(self, gradient: Model, size: int) -> None:
        for value, square, change in zip(self.model, self.squares, gradient):
            change = change / size
            square += change * change
            value += self.rate * change / np.sqrt(square)


def _summed(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the vectors that belong to each class."""
    return np.stack([np.bincount(rows, column, CLASSES) for column in values.T], axis=1)


def _train(documents: DataFrame, counts: Counts) -> np.ndarray:
    """The flat model after all rounds; each averages the models that tasks train on their parts."""

    def classes_of(batch: pa.RecordBatch) -> Iterator[dict]:
        token, ending, bounds = _tokens(batch.column("text"))
        yield {"key": batch.column("key"), "classes": list_column(_looked_up(counts, token, ending)[0].astype(np.int16), bounds)}

    texts = saved(map_batches(documents.select(F.xxhash64("doc_id", "text").alias("key"), "text"), classes_of, "key long, classes array<short>"))
    parts = texts.repartition(-(-counts.tokens // PART_TOKENS) or 1, "key").sortWithinPartitions("key").select("classes")
    flat = _flat(_start_model(counts.class_counts))
    noise = np.exp(_from_flat(flat).bias)
    columns = [f"w{i}" for i in range(DIMENSIONS)]
    for n in range(ROUNDS):
        trained = parts.mapInArrow(_part_trainer(flat, noise, LEARNING_RATE / (n + 1)), "part long, tokens double, " + ", ".join(f"{c} double" for c in columns))
        rows = trained.groupBy("part").agg(*[(F.sum(F.col(c) * F.col("tokens")) / F.sum("tokens")).alias(c) for c in columns]).toArrow()
        if rows.num_rows:
            flat = np.stack([rows.column(c).to_numpy() for c in columns], axis=1)[np.argsort(rows.column("part").to_numpy())].ravel()
    discard(texts)
    return flat


def _part_trainer(start: np.ndarray, noise: np.ndarray, rate: float):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = _Trainer(start, noise, rate)
        for batch in batches:
            texts = batch.column("classes")
            target = texts.flatten().to_numpy().astype(np.int32)
            one, two = _contexts(target, np.concatenate(([0], np.cumsum(texts.value_lengths().to_numpy()))))
            for at in range(0, target.size, BATCH):
                trainer.learn(target[at: at + BATCH], one[at: at + BATCH], two[at: at + BATCH])
        if trainer.tokens:
            flat = _flat(trainer.model).reshape(-1, DIMENSIONS)
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array(np.arange(len(flat))), "tokens": pa.array(np.full(len(flat), float(trainer.tokens)))}
                | {f"w{i}": pa.array(flat[:, i]) for i in range(DIMENSIONS)})

    return train


def _log_tables(m: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """log10 parts of p(word | one, two) by (one, word), (two, word) and (one, two)."""
    one = (m.context * m.position[0]) @ m.word.T + m.bias
    two = (m.context * m.position[1]) @ m.word.T
    one[:, _START] = -np.inf  # never a word
    high = one.max(axis=1, keepdims=True), two.max(axis=1, keepdims=True)
    normaliser = np.log(np.exp(one - high[0]) @ np.exp(two - high[1]).T) + high[0] + high[1].T
    return tuple((table / np.log(10)).astype(np.float32) for table in (one, two, normaliser))


@lru_cache(maxsize=1)
def _tables_of(flat: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tables of a flat model, kept for the next task of the same worker."""
    return _log_tables(_from_flat(np.frombuffer(flat)))


def text_probabilities(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Per document: n_tokens, n_known, train_tokens, base_score and score.

    ``base_score`` is the log10 probability under smoothed word frequencies
    alone, ``score`` that of the model.  Both tables need doc_id and text.  A
    null or empty text is one end token.  Rows equal in doc_id and text are one document;
    ``text_key`` tells apart different texts under one doc_id.
    """
    counted = saved(_token_counts(training))
    counts = _shared_counts(counted)
    model = _train(training, counts).tobytes()

    def convert(batch: pa.RecordBatch) -> Iterator[dict]:
        one_word, two_word, normaliser = _tables_of(model)
        token, ending, bounds = _tokens(batch.column("text"))
        classes, n = _looked_up(counts, token, ending)
        one, two = _contexts(classes, bounds)
        predicted = one_word[one, classes] + two_word[two, classes] - normaliser[one, two]
        shared, own = n > 0, classes >= _OWN
        log_n = np.log10(n + 0.5)
        in_class = np.where(own, 0, np.where(shared, log_n, 0) - counts.log_sizes[classes])

        def total(values: np.ndarray) -> pa.Array:
            return pa.array(np.add.reduceat(values.astype(np.float64), bounds[:-1]))

        missing = np.flatnonzero(~shared)
        yield {
            "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
            "n_tokens": pa.array(np.diff(bounds)), "n_shared": total(shared),
            "log_shared": total(np.where(shared, log_n, 0)), "predicted": total(predicted + in_class), "missing": list_column(token[missing], np.searchsorted(missing, bounds)),
        }

    scored = map_batches(
        documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), convert,
        "doc_id long, text_key long, n_tokens long, n_shared double, log_shared double, "
        "predicted double, missing array<long>")
    return _with_joined_counts(saved(scored), counted, counts)


def _with_joined_counts(scored: DataFrame, counted: DataFrame, counts: Counts) -> DataFrame:
    """Adds the counts of the words that the tasks did not hold."""
    key = ["doc_id", "text_key"]
    once = scored.dropDuplicates(key)
    log_missing = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    looked_up = once.select(*key, F.explode("missing").alias("token")).groupBy(*key, "token").agg(
        F.count("*").alias("times")).join(counted.select("token", "n"), "token", "left").groupBy(*key).agg(
        F.sum(F.col("times") * log_missing).alias("log_missing"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_joined"),
    ).select(F.col("doc_id").alias("id"), F.col("text_key").alias("tk"), "log_missing", "n_joined")

    log_all = F.lit(float(np.log10(counts.tokens + 0.5 * (counts.distinct + 1))))
    rest = F.coalesce("log_missing", F.lit(0.0))
    return once.join(
        looked_up, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("tk")), "left"
    ).select(
        *key, "n_tokens", (F.col("n_shared") + F.coalesce("n_joined", F.lit(0))).cast("long").alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("log_shared") + rest - F.col("n_tokens") * log_all).alias("base_score"),
        (F.col("predicted") + rest).alias("score"),
    )
