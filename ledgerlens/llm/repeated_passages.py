"""Passages that repeat across documents, found paragraph by paragraph.

Copied passages seldom start where a line does, so paragraphs are defined by
content: a paragraph is the PARAGRAPH_WORDS words from an anchor on, and
anchors are the places whose 5-word hash is the smallest of some window.
Both depend on the words alone, so any shared run of PASSAGE_WORDS words has
a paragraph that both documents cut in the same way.

Equal paragraphs form a class.  Classes that may be near copies of each
other meet through MinHash bands over their 5-word shingles, are verified by
exact Jaccard index and joined into components.  The members of a bucket are
first compared with one centre; those that are then still apart are compared
with each other, block by block.  Of every component the
first paragraph, by doc_id and place, is kept; its copies in other documents go,
with the words on either side that an earlier document has there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.near_duplicates import BLOCK, common_members
from ledgerlens.llm.storage import discard, only_result, saved
from ledgerlens.llm.text_arrays import (
    NOT_SPACE,
    U64,
    Words,
    find_words,
    list_column,
    map_batches,
    mix64,
    run_hashes,
    run_starts,
    text_bytes,
)

PASSAGE_WORDS = 50
PARAGRAPH_WORDS = 20
SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# A pair at the threshold meets with probability 99.3 %, as a short passage may have
# only one paragraph; paragraphs with a single shingle in common seldom meet.
BANDS = 6
BAND_ROWS = 2
SIDE_WORDS = PASSAGE_WORDS - PARAGRAPH_WORDS
# Lengths of shared words beside a paragraph that are shuffled together.
SIZES_AT_ONCE = 6


def _rolling(values: np.ndarray, width: int, smaller: np.ufunc) -> np.ndarray:
    """Smallest (or largest) of every ``width`` consecutive values, by doubling."""
    span, out = 1, values
    while 2 * span <= width:
        out = smaller(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return smaller(out[: out.size - rest], out[rest:]) if rest else out


def _anchors(words: Words) -> np.ndarray:
    """Word indexes at which the paragraphs of the texts start."""
    width = PASSAGE_WORDS - PARAGRAPH_WORDS + 1
    places = run_starts(words.bounds, PARAGRAPH_WORDS)
    if not places.size:
        return places
    order = run_hashes(words.hashes, places, places + SHINGLE_WORDS)
    # Infinite padding keeps the windows of one text off the next.
    text = np.searchsorted(words.bounds, places, side="right") - 1
    at = np.arange(places.size) + (np.cumsum(np.concatenate(([0], text[1:] != text[:-1]))) + 1) * width
    padded = np.full(at[-1] + width + 1, np.iinfo(np.uint64).max, dtype=U64)
    padded[at] = order
    least = _rolling(padded, width, np.minimum)
    least[least == np.iinfo(np.uint64).max] = 0
    chosen = np.flatnonzero(_rolling(least, width, np.maximum)[at - width + 1] == order)
    # Looping text has the same paragraph at anchor after anchor; its first, its last and
    # one per paragraph length are enough.
    paragraph = run_hashes(words.hashes, places[chosen], places[chosen] + PARAGRAPH_WORDS)
    same = np.zeros(chosen.size, dtype=bool)
    same[1:] = (paragraph[1:] == paragraph[:-1]) & (np.diff(at[chosen]) < width)
    head = np.maximum.accumulate(np.where(same, 0, np.arange(chosen.size)))
    step = (chosen - chosen[head]) // PARAGRAPH_WORDS
    return places[chosen[~same | ~np.append(same[1:], False) | (step != np.concatenate(([-1], step[:-1])))]]


def _paragraph_shingles(words: Words, anchors: np.ndarray) -> np.ndarray:
    """One row of shingle hashes per paragraph."""
    starts = (anchors[:, None] + np.arange(PARAGRAPH_WORDS - SHINGLE_WORDS + 1)).ravel()
    return run_hashes(words.hashes, starts, starts + SHINGLE_WORDS).reshape(anchors.size, PARAGRAPH_WORDS - SHINGLE_WORDS + 1)


def _paragraphs(documents: DataFrame) -> DataFrame:
    """Per paragraph: doc_id, place, hash of its words, and its band keys."""
    odd = mix64(np.arange(1, BANDS * BAND_ROWS + 1, dtype=U64)) | U64(1)

    def convert(batch: pa.RecordBatch) -> Iterator[dict]:
        words = find_words(batch.column("text"), NOT_SPACE)
        anchors = _anchors(words)
        row = np.searchsorted(words.bounds, anchors, side="right") - 1
        members = _paragraph_shingles(words, anchors)
        least = np.stack([(members * factor).min(axis=1) for factor in odd], axis=1).reshape(-1, BANDS, BAND_ROWS)
        keys = mix64((least * odd[:BAND_ROWS]).sum(axis=2, dtype=U64)).view(np.int64)
        yield {
            "doc_id": batch.column("doc_id").take(pa.array(row)),
            "at": pa.array((anchors - words.bounds[row]).astype(np.int32)),
            "paragraph": pa.array(run_hashes(words.hashes, anchors, anchors + PARAGRAPH_WORDS).view(np.int64)),
        } | {f"band{b}": pa.array(keys[:, b]) for b in range(BANDS)}

    columns = ", ".join(f"band{b} long" for b in range(BANDS))
    return map_batches(documents.select("doc_id", "text"), convert, f"doc_id long, at int, paragraph long, {columns}")


def _found_again(words: Words, places: pa.ListArray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Rows and first words of the listed places (at, paragraph, ...), and their further fields.

    Rows that share a doc_id may have another text at a place; those are left out.
    """
    at, paragraph, *more = (c.to_numpy() for c in places.flatten().flatten())
    row = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy())
    first = words.bounds[row] + at
    here = np.flatnonzero(first + PARAGRAPH_WORDS <= words.bounds[row + 1])
    here = here[run_hashes(words.hashes, first[here], first[here] + PARAGRAPH_WORDS).view(np.int64) == paragraph[here]]
    return row[here], first[here], [c[here] for c in (at, paragraph, *more)]


def _band_candidates(members: DataFrame) -> DataFrame:
    """Rows (bucket, a, b): the classes a of every shared bucket of one band, beside its smallest, b."""
    # Nearly all buckets have one class, or paragraphs of one document that
    # overlap; they are gone before anything is joined back.
    centres = members.groupBy("bucket").agg(
        F.min("paragraph").alias("b"), F.max("paragraph").alias("last"), F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"),
    ).where("b <> last and first_doc <> last_doc").select("bucket", "b")
    return members.select("bucket", "paragraph").join(centres, "bucket").where("paragraph <> b").select("bucket", F.col("paragraph").alias("a"), "b").distinct()


@only_result
def _candidates(paragraphs: DataFrame) -> DataFrame:
    """The candidates of all bands, one band after the other, so that only one is shuffled at a time."""
    bands = [paragraphs.select("paragraph", "doc_id", F.col(f"band{b}").alias("bucket")) for b in range(BANDS)]
    return reduce(DataFrame.union, [saved(_band_candidates(band)) for band in bands])


def _shingle_sets(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows (paragraph, members, home) of the classes that share a bucket with another.

    Classes have the same ``home`` only if one document has all of both: these
    are paragraphs that overlap or repeat inside it, not copies.
    """
    home = F.when(F.col("first.doc_id") == F.col("last_doc"), F.xxhash64("last_doc")).otherwise(F.xxhash64("paragraph", F.lit(1)))
    places = classes.where("paired").groupBy("first.doc_id").agg(
        F.collect_list(F.struct("first.at", "paragraph", home.alias("home"))).alias("places"))

    def convert(batch: pa.RecordBatch) -> Iterator[dict]:
        words = find_words(batch.column("text"), NOT_SPACE)
        _, first, (_, paragraph, home) = _found_again(words, batch.column("places"))
        bounds = np.arange(first.size + 1) * (PARAGRAPH_WORDS - SHINGLE_WORDS + 1)
        yield {"paragraph": pa.array(paragraph), "home": pa.array(home),
               "members": list_column(_paragraph_shingles(words, first).ravel().view(np.int64), bounds)}

    found = map_batches(documents.join(places, "doc_id").select("text", "places"), convert, "paragraph long, home long, members array<long>")
    return found.groupBy("paragraph").agg(F.array_distinct(F.first("members")).alias("members"), F.first("home").alias("home"))


def _near_classes(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose exact Jaccard index reaches the threshold."""
    common = F.size(F.array_intersect("members_a", "members_b"))
    return pairs.join(sets.select(F.col("paragraph").alias("a"), F.col("members").alias("members_a"), F.col("home").alias("home_a")), "a").join(
        sets.select(F.col("paragraph").alias("b"), F.col("members").alias("members_b"), F.col("home").alias("home_b")), "b"
    ).where("home_a <> home_b").where(100 * common >= SIMILARITY_PERCENT * (F.size("members_a") + F.size("members_b") - common)).select("a", "b")


def _split_buckets(located: DataFrame, sets: DataFrame) -> DataFrame:
    """The members of buckets of more than BLOCK, in smaller buckets that near pairs still share.

    Two sets that reach the threshold have so many shingles in common that, in any
    order, one is among the first of both.  With shingles that many members have
    put last, members that only quote the same phrase don't meet.
    """
    large = located.groupBy("bucket").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK).select("bucket")
    members = saved(located.join(large, "bucket").join(sets.select("paragraph", "members"), "paragraph").select(
        "bucket", "paragraph", "component", F.size("members").alias("size"), F.explode("members").alias("shingle")))
    frequent = members.groupBy("bucket", "shingle").agg((F.count("*") > BLOCK).alias("frequent")).where("frequent")
    ordered = members.join(frequent, ["bucket", "shingle"], "left").groupBy("bucket", "paragraph", "component", "size").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("frequent", F.lit(False)).alias("frequent"), "shingle"))).alias("order"))
    first = F.slice("order", 1, F.col("size") - F.ceil(F.col("size") * SIMILARITY_PERCENT / 100).cast("int") + 1)
    split = ordered.select("bucket", "paragraph", "component", F.explode(first["shingle"]).alias("shingle")).select(
        F.xxhash64("bucket", "shingle").alias("bucket"), "paragraph", "component")
    return located.join(large, "bucket", "left_anti").union(split)


def _joining_pairs(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """As few of the pairs (a, b) as connect all that the pairs connect."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    kept = []
    for pair in np.unique(np.stack([a, b], axis=1), axis=0).tolist():
        first, second = map(root, pair)
        if first != second:
            parent[first] = second
            kept.append(pair)
    return pd.DataFrame(np.array(kept, dtype=np.int64).reshape(-1, 2), columns=["a", "b"])


def _remaining_classes(candidates: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of components that near pairs of one bucket connect, where its centre has not.

    All members are compared; of the links found in one tile, those that connect nothing new are left out.

    Large buckets are split by shingle first.  Small buckets share tiles; one that
    is still large is cut into blocks, and each two blocks make a tile.
    """
    located = saved(_split_buckets(candidates.join(components, candidates["a"] == components["node"], "left").select(
        "bucket", F.col("a").alias("paragraph"), F.coalesce("component", "a").alias("component")), sets))
    spread = saved(located.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size")
    ).where("low <> high").select("bucket", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"), "size"))
    tiles = max(1, (spread.agg(F.sum("size")).first()[0] or 0) // BLOCK)
    tiled = located.join(spread, "bucket").join(sets, "paragraph").select(
        "bucket", "paragraph", "component", "members", "home", "blocks",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("bucket"), F.lit(tiles))).otherwise(F.col("bucket")).alias("tile"),
        F.pmod(F.xxhash64("paragraph"), F.col("blocks")).cast("int").alias("block"),
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows["block"] == rows["block"].min()], rows[rows["block"] == rows["block"].max()]
        common = common_members(list(left["members"]), list(right["members"]))
        sizes = [side["members"].map(len).to_numpy() for side in (left, right)]
        linked = 100 * common >= SIMILARITY_PERCENT * (sizes[0][:, None] + sizes[1] - common)
        for column, same in (("component", False), ("home", False), ("bucket", True)):
            linked &= (left[column].to_numpy()[:, None] == right[column].to_numpy()) == same
        a, b = np.nonzero(linked)
        return _joining_pairs(left["component"].to_numpy()[a], right["component"].to_numpy()[b])

    return tiled.groupBy("tile", F.col("blocks") == 1, F.least("block", "other"), F.greatest("block", "other")).applyInPandas(
        compare, "a long, b long")


@only_result
def _near_components(documents: DataFrame, candidates: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows (node, component) of the classes that have near copies."""
    sets = saved(_shingle_sets(documents, classes))
    components = connected_components(saved(_near_classes(candidates.select("a", "b").distinct(), sets)))
    rest = saved(_remaining_classes(candidates, components, sets))
    # A component's links to its first member stand for all links found before.
    return components if rest.isEmpty() else connected_components(components.toDF("a", "b").union(rest))


@only_result
def _shared_sides(documents: DataFrame, located: DataFrame, ends: DataFrame) -> DataFrame:
    """Rows (doc_id, at, before, after): words beside a paragraph that an earlier document shares.

    ``ends`` has the kept paragraphs (kept) whose copies are to be looked at, and on which side.
    A shared run has an anchor within SIDE_WORDS of either end, so no more
    words are looked at.  Every length has a hash of its own, whose smallest
    doc_id tells whether an earlier document has the same words there.
    """
    places = located.join(ends, "kept").groupBy("doc_id").agg(
        F.collect_set(F.struct("at", "paragraph", "side", F.xxhash64("kept").alias("group"))).alias("places"))

    def convert(batch: pa.RecordBatch) -> Iterator[dict]:
        words = find_words(batch.column("text"), NOT_SPACE)
        row, first, (at, _, side, group) = _found_again(words, batch.column("places"))
        last = np.where(side == 1, words.bounds[row + 1] - first - PARAGRAPH_WORDS, first - words.bounds[row])
        count = np.minimum(last, SIDE_WORDS)
        bounds = np.concatenate(([0], np.cumsum(count)))
        here = np.repeat(np.arange(first.size), count)
        size = np.arange(bounds[-1]) - bounds[here] + 1
        starts = np.where(side[here] == 1, first[here] + PARAGRAPH_WORDS, first[here] - size)
        context = mix64(group[here].view(U64) + side[here].astype(U64))
        runs = mix64(run_hashes(words.hashes, starts, starts + size) ^ context).view(np.int64)
        yield {"doc_id": batch.column("doc_id").take(pa.array(row)), "at": pa.array(at), "side": pa.array(side),
               "runs": list_column(runs, bounds)}

    beside = saved(map_batches(documents.join(places, "doc_id").select("doc_id", "text", "places"), convert,
                               "doc_id long, at int, side int, runs array<long>"))

    def longest(first_size: int) -> DataFrame:
        """Of SIZES_AT_ONCE lengths, the longest that an earlier document shares."""
        runs = beside.select("doc_id", "at", "side", F.posexplode(F.slice("runs", first_size, SIZES_AT_ONCE)).alias("more", "run"))
        shared = runs.groupBy("run").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc <> last_doc")
        return runs.join(shared, "run").where("doc_id > first_doc").groupBy("doc_id", "at", "side").agg(
            (F.max("more") + first_size).alias("size"))

    found = reduce(DataFrame.union, [saved(longest(size)) for size in range(1, SIDE_WORDS + 1, SIZES_AT_ONCE)])
    return found.groupBy("doc_id", "at").agg(
        F.max(F.when(F.col("side") == 0, F.col("size"))).alias("before"),
        F.max(F.when(F.col("side") == 1, F.col("size"))).alias("after"))


@only_result
def repeated_passages(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, first_word, n_words, kept_doc_id): passages to remove and who keeps them.

    Words are split at white space and counted from 0, and compared with A-Z
    in lower case.  Overlapping copies form one row; ``kept_doc_id`` is then the smallest.
    Every shared run of PASSAGE_WORDS words is found and goes from end to end, shorter ones from
    PARAGRAPH_WORDS words on where an anchor falls inside.  Repetition inside one document
    is left alone, and so are null and short texts.  Rows that share a doc_id count as one document;
    rows without one are ignored.
    """
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    banded = saved(_paragraphs(documents))
    candidates = _candidates(banded)
    paragraphs = saved(banded.select("doc_id", "at", "paragraph"))
    discard(banded)
    paired = candidates.select(F.col("a").alias("paragraph")).union(candidates.select("b")).distinct().withColumn("paired", F.lit(True))
    classes = saved(paragraphs.groupBy("paragraph").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last_doc")
    ).join(paired, "paragraph", "left").where("paired or last_doc <> first.doc_id"))
    components = _near_components(documents, candidates, classes)
    discard(candidates)
    grouped = classes.join(components, classes["paragraph"] == components["node"], "left").select(
        "paragraph", "first", "last_doc", "component")
    exact = grouped.where("component is null and last_doc <> first.doc_id").select("paragraph", F.col("first").alias("kept"))
    near = grouped.where("component is not null")
    near = near.join(near.groupBy("component").agg(F.min("first").alias("kept")), "component").select(
        "paragraph", "kept")
    located = saved(paragraphs.select("doc_id", "at", "paragraph").join(exact.union(near), "paragraph"))
    copies = located.where("doc_id <> kept.doc_id")

    along = Window.partitionBy("doc_id").orderBy("at")
    before = F.lag(F.struct("at", "kept")).over(along)
    # The few words between two paragraphs that are equally far apart in the kept document go too.
    aligned = (F.col("kept.doc_id") == before["kept"]["doc_id"]) & (
        F.col("at") - before["at"] == F.col("kept.at") - before["kept"]["at"])
    reach = before["at"] + F.when(aligned, PASSAGE_WORDS - PARAGRAPH_WORDS + 1).otherwise(PARAGRAPH_WORDS)
    whole = Window.partitionBy("doc_id", "span")
    placed = saved(copies.groupBy("doc_id", "at").agg(F.min("kept").alias("kept")).withColumn(
        "starts", F.coalesce(F.col("at") > reach, F.lit(True)).cast("int")
    ).withColumn("span", F.sum("starts").over(along)).select(
        "doc_id", "at", "kept", F.min("at").over(whole).alias("first_at"), F.max("at").over(whole).alias("last_at")))
    # Paragraphs near an end all count: the outermost may be a near copy that begins a word earlier or later.
    ends = placed.where(F.col("at") - F.col("first_at") <= SIDE_WORDS).select("kept", F.lit(0).alias("side")).union(
        placed.where(F.col("last_at") - F.col("at") <= SIDE_WORDS).select("kept", F.lit(1))).distinct()
    stretched = placed.join(_shared_sides(documents, located, ends), ["doc_id", "at"], "left").groupBy("doc_id", "first_at", "last_at").agg(
        F.min(F.col("at") - F.coalesce("before", F.lit(0))).alias("first_word"),
        F.max(F.col("at") + PARAGRAPH_WORDS + F.coalesce("after", F.lit(0))).alias("end"),
        F.min("kept.doc_id").alias("kept_doc_id"))
    along = Window.partitionBy("doc_id").orderBy("first_word", "end")
    covered = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    return stretched.withColumn("starts", F.coalesce(F.col("first_word") > covered, F.lit(True)).cast("int")).withColumn(
        "span", F.sum("starts").over(along.rowsBetween(Window.unboundedPreceding, 0))
    ).groupBy("doc_id", "span").agg(
        F.min("first_word").alias("first_word"), (F.max("end") - F.min("first_word")).alias("n_words"),
        F.min("kept_doc_id").alias("kept_doc_id"),
    ).drop("span")


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """The documents, all columns, with repeated passages cut out of ``text``.

    A document that consisted of nothing else is dropped.  Documents without
    repeated passages come back unchanged.
    """
    spans = saved(repeated_passages(documents).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("spans")))

    @F.pandas_udf("string")
    def cut(texts, spans):
        return texts.combine(spans, _without)

    same = documents["doc_id"] == spans["doc_id"]
    text = cut(documents["text"], spans["spans"]).alias("text")
    shorter = documents.join(spans, same).select(*[text if c == "text" else documents[c] for c in documents.columns])
    # Only texts that lose something pass through Python.
    return documents.join(spans, same, "left_anti").union(shorter.where("length(trim(text)) > 0"))


def _without(text: str | None, spans) -> str | None:
    if text is None or spans is None:
        return text
    data, _ = text_bytes(pa.array([text]))
    words = find_words(pa.array([text]), NOT_SPACE)
    keep = np.ones(data.size, dtype=bool)
    for span in spans:
        last = span["first_word"] + span["n_words"]
        if last <= words.starts.size:
            keep[words.starts[span["first_word"]]: words.starts[last] if last < words.starts.size else data.size] = False
    return data[keep].tobytes().decode()
