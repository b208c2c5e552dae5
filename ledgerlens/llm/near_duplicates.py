"""Near-duplicate documents: MinHash candidates, exact confirmation, components.

Two documents are linked when the Jaccard index of their word shingle sets
reaches a threshold.  The steps:

1. Every text is reduced to a signature, the minima of many universal hash
   functions over its shingles, and to a digest of its shingle set.
   Documents with equal sets collapse to one representative, so thousands of
   copies of one text cost as much as one.
2. Signatures are cut into bands; representatives that agree on a band share
   a bucket.
3. In rounds, each representative is compared with one centre of its buckets
   that is not yet in its component.  A group of n near copies so costs about
   n comparisons instead of n * n / 2.  Members that then still share a bucket
   but no component are compared exhaustively, block by block, so no
   candidate is left out.
4. A comparison first checks the signatures, then the full shingle sets.

Links that pass join their documents; components are labelled by their
smallest doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import saved
from ledgerlens.llm.text_arrays import NOT_SPACE, U64, find_words, list_column, map_batches, mix64, shingles

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# A pair at the threshold misses every band with probability 2.4e-5.
BANDS = 28
BAND_ROWS = 4
STAR_ROUNDS = 2
BLOCK = 256  # documents on either side of an exhaustive comparison
# Signatures that agree on less than this much below the threshold, five
# standard deviations, rule a pair out before its full sets are compared.
SIGNATURE_SLACK_PERCENT = 21


def _signature(members: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Minimum of ``size`` universal hash functions over each non-empty set."""
    odd = mix64(np.arange(1, size + 1, dtype=U64)) | U64(1)
    shift = mix64(np.arange(size + 1, 2 * size + 1, dtype=U64))
    signature = np.empty((bounds.size - 1, size), dtype=np.uint32)
    hashed = np.empty_like(members)
    for i in range(size):
        np.multiply(members, odd[i], out=hashed)
        np.add(hashed, shift[i], out=hashed)
        signature[:, i] = np.minimum.reduceat(hashed, bounds[:-1]) >> U64(32)
    return signature.view(np.int32)


def _distinct(members: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    return [np.unique(members[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def shingle_signatures(documents: DataFrame, words: int = SHINGLE_WORDS, size: int = BANDS * BAND_ROWS) -> DataFrame:
    """Per row: doc_id, n_shingles, two digest columns of the set, and its signature.

    A text without words has no shingles and a null signature.
    """

    def convert(batch: pa.RecordBatch) -> Iterator[dict]:
        members, bounds = shingles(find_words(batch.column("text"), NOT_SPACE), words)
        sets = _distinct(members, bounds)
        filled = np.diff(bounds) > 0
        signature = np.zeros((filled.size, size), dtype=np.int32)
        if filled.any():
            signature[filled] = _signature(members, np.append(bounds[:-1][filled], bounds[-1]), size)
        flat = np.arange(filled.size + 1) * size
        yield {
            "doc_id": batch.column("doc_id"),
            "n_shingles": pa.array(np.array([s.size for s in sets], dtype=np.int64)),
            "set_sum": pa.array(np.array([s.sum(dtype=U64) for s in sets], dtype=U64).view(np.int64)),
            "set_xor": pa.array(np.array([np.bitwise_xor.reduce(mix64(s)) for s in sets], dtype=U64).view(np.int64)),
            "signature": pa.ListArray.from_arrays(
                pa.array(flat.astype(np.int32)), pa.array(signature.ravel()), mask=pa.array(~filled)),
        }

    return map_batches(documents.select("doc_id", "text"), convert,
                       "doc_id long, n_shingles long, set_sum long, set_xor long, signature array<int>")


def _shingle_sets(documents: DataFrame, words: int) -> DataFrame:
    def convert(batch: pa.RecordBatch) -> Iterator[dict]:
        sets = _distinct(*shingles(find_words(batch.column("text"), NOT_SPACE), words))
        bounds = np.concatenate(([0], np.cumsum([s.size for s in sets])))
        yield {
            "doc_id": batch.column("doc_id"),
            "set_sum": pa.array(np.array([s.sum(dtype=U64) for s in sets], dtype=U64).view(np.int64)),
            "members": list_column(np.concatenate(sets).view(np.int64), bounds),
        }

    return map_batches(documents.select("doc_id", "text"), convert, "doc_id long, set_sum long, members array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets reach the threshold."""
    least_agreement = (percent - SIGNATURE_SLACK_PERCENT) / 100

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = {name: batch.column(name) for name in batch.schema.names}
            passed = np.zeros(batch.num_rows, dtype=bool)
            for i in range(batch.num_rows):
                ours, theirs = (np.asarray(column[c][i].values) for c in ("signature_a", "signature_b"))
                if (ours == theirs).mean() < least_agreement:
                    continue
                ours, theirs = (np.asarray(column[c][i].values) for c in ("members_a", "members_b"))
                common = np.intersect1d(ours, theirs, assume_unique=True).size
                passed[i] = 100 * common >= percent * (ours.size + theirs.size - common)
            kept = pa.array(passed)
            yield pa.RecordBatch.from_pydict({"a": column["a"].filter(kept), "b": column["b"].filter(kept)})

    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("members").alias(f"members_{name}"),
                           F.col("signature").alias(f"signature_{name}"))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "a long, b long")


def _star_pairs(located: DataFrame, tried: DataFrame | None, turn: int) -> DataFrame:
    """Untried pairs of a bucket's centre with the members outside its component.

    ``located`` has the members of the buckets with their components.  The
    centre is a member of the bucket's largest component, another one each round, so once
    a large group has formed only the members it lacks are compared.
    In the first round, when every member is alone, each is paired once.
    """
    order = F.col("doc_id") if turn == 0 else F.xxhash64("doc_id", "bucket", F.lit(turn))
    homes = located.groupBy("bucket", "component").agg(
        F.count("*").alias("size"), F.min(F.struct(order.alias("rank"), F.col("doc_id").alias("centre"))).alias("c"))
    centres = homes.groupBy("bucket").agg(
        F.min(F.struct((-F.col("size")).alias("size"), F.col("c.rank"), F.col("c.centre"), F.col("component").alias("home"))).alias("c"))
    offers = located.join(centres, "bucket").where("component <> c.home").select(
        F.greatest("doc_id", "c.centre").alias("a"), F.least("doc_id", "c.centre").alias("b"), "doc_id"
    )
    if turn == 0:
        return offers.groupBy("doc_id").agg(F.min(F.struct("b", "a")).alias("p")).select("p.a", "p.b").distinct()
    return offers.select("a", "b").distinct().join(tried, ["a", "b"], "left_anti")


def common_members(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every set on the left with every set on the right."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    places = []
    for side in (left, right):
        members, row = np.concatenate(side), np.repeat(np.arange(len(side)), [m.size for m in side])
        at = np.searchsorted(shared, members)
        here = np.flatnonzero(shared[np.minimum(at, shared.size - 1)] == members) if shared.size else at[:0]
        order = here[np.argsort(at[here])]
        places.append((at[order], row[order]))
    for first in range(0, shared.size, 4096):  # incidence matrices of a bounded width
        matrices = []
        for (at, row), side in zip(places, (left, right)):
            a, b = np.searchsorted(at, (first, first + 4096))
            matrix = np.zeros((len(side), 4096), dtype=np.float32)
            matrix[row[a:b], at[a:b] - first] = 1
            matrices.append(matrix)
        common += matrices[0] @ matrices[1].T
    return common


def _remaining_links(located: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every link that is left between members of one bucket and different components.

    The members concerned fall into groups connected by their buckets.  Tiles
    of two blocks of a group are compared by matrix products over their full
    sets, so no pair but a link ever becomes a row.
    """
    spread = located.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min("doc_id").alias("b")).where("low <> high")
    near = saved(located.join(spread, "bucket").select("doc_id", "component", "b").distinct())
    groups = connected_components(near.select(F.col("doc_id").alias("a"), "b"))
    members = near.select("doc_id", "component").distinct().join(groups.withColumnRenamed("node", "doc_id").toDF("doc_id", "group"), "doc_id")
    # Small groups share tiles; a large one is cut into blocks of about BLOCK members.
    sizes = groups.groupBy(F.col("component").alias("group")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    small = max(1, 2 * groups.count() // BLOCK)
    placed = members.join(sizes, "group").select(
        "doc_id", "component", "group", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(small))).otherwise(F.col("group")).alias("tile"),
        F.col("blocks"), F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int").alias("block"))
    tiled = placed.join(sets.select("doc_id", "members"), "doc_id").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows["block"] == rows["block"].min()], rows[rows["block"] == rows["block"].max()]
        common = common_members(list(left["members"]), list(right["members"]))
        sizes = [side["members"].map(len).to_numpy() for side in (left, right)]
        linked = 100 * common >= percent * (sizes[0][:, None] + sizes[1] - common)
        for column, same in (("component", False), ("group", True)):
            linked &= (left[column].to_numpy()[:, None] == right[column].to_numpy()) == same
        a, b = np.nonzero(linked)
        return pd.DataFrame({"a": left["doc_id"].to_numpy()[a], "b": right["doc_id"].to_numpy()[b]})

    return tiled.groupBy("tile", F.col("blocks") == 1, F.least("block", "other"), F.greatest("block", "other")).applyInPandas(
        compare, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
                    bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept (the component's first).

    Rows that share a doc_id are one document, whose text is the one with the
    smallest set digest.  Documents without words are linked with nothing.
    A null doc_id can't be named in a result, so such rows are left out.  Other columns are ignored; an empty table gives
    no rows.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    signed = saved(shingle_signatures(documents, words, bands * band_rows))
    identity = ["n_shingles", "set_sum", "set_xor"]
    digests = signed.groupBy("doc_id").agg(F.min(F.struct(*identity)).alias("s")).select("doc_id", "s.*")
    sets = saved(digests.where("n_shingles > 0").groupBy(*identity).agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    firsts = saved(signed.join(
        sets.select(F.col("first_id").alias("doc_id"), *identity), ["doc_id", *identity]
    ).dropDuplicates(["doc_id"]).select("doc_id", "set_sum", "signature"))

    keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda i: F.xxhash64(i, F.slice("signature", i * band_rows + 1, band_rows)),
    )
    members = firsts.select("doc_id", F.explode(keys).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = saved(members.join(shared, "bucket"))

    candidates = members.select("doc_id").distinct()
    full = saved(
        _shingle_sets(documents.join(candidates, "doc_id", "left_semi"), words)
        .join(firsts, ["doc_id", "set_sum"]).dropDuplicates(["doc_id"])
    )
    components = spark.createDataFrame([], "node long, component long")
    tried = None
    for turn in range(STAR_ROUNDS + 1):
        located = members.join(components, members["doc_id"] == components["node"], "left").select(
            "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
        if turn < STAR_ROUNDS:
            pairs = saved(_star_pairs(located, tried, turn))
            tried = pairs if tried is None else tried.union(pairs)
            found = saved(_confirmed(pairs, full, percent))
        else:
            found = saved(_remaining_links(located, full, percent))
        if not found.isEmpty():
            # A component's links to its first member stand for all links found before.
            components = connected_components(components.toDF("a", "b").union(found))

    homes = sets.join(components, sets["first_id"] == components["node"], "left").select(
        *identity, F.coalesce("component", "first_id").alias("home"))
    return digests.join(homes, identity, "left").select(
        "doc_id", "n_shingles", F.coalesce("home", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("home", "doc_id")).alias("kept"),
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents, all columns, of which one of each near-duplicate group is kept.

    Rows without doc_id stay; of rows that share one, all stay or go.
    """
    dropped = near_duplicates(documents).where("not kept").select("doc_id")
    return documents.join(dropped, documents["doc_id"] == dropped["doc_id"], "left_anti")
