"""Quality rules: plain counts, and divergence from how a language usually looks.

Besides fixed rules on length and repetition, a document is compared with
references for the languages of the corpus.  A reference is the average
share of each character class and of each common word in the documents that
carry the language's label.  The Jensen-Shannon distance says how far a
document's own shares are from it: decorated, shouted, tabular or looping
text lies far from every language.  Short texts have unreliable shares, so
each distance applies only from a minimum length on.

Everything is a Spark SQL expression or aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import saved

WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
# Greatest distance from the nearest language, and the words from which it counts.
MOST_CHARACTER_DISTANCE = 0.17
LEAST_WORDS_FOR_CHARACTERS = 30
MOST_WORD_DISTANCE = 0.75
LEAST_WORDS_FOR_COMMON = 100

_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
# What each class keeps when everything else is removed; the rest is lower-case text.
_CLASSES = {
    "symbols": _SYMBOLS,
    "spaces": _SPACE,
    "capitals": r"\p{Lu}",
    "digits": r"\p{Nd}",
    "marks": r"""!?.,;:'"()""",
}
# The most frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with",
    "der", "die", "und", "das", "von", "zu", "den", "nicht", "ist", "ein",
    "le", "la", "et", "les", "des", "en", "un", "du", "que", "est",
    "el", "los", "y", "se", "las", "por", "con", "una", "no", "al",
)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of WINDOW words that the text has twice or more."""

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = _bound(ordered, lambda s: F.filter(
            s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])))
        return _bound(F.sort_array(F.transform(places, lambda x: x["i"])), covered)

    windows = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, WINDOW)])),
        1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0)),
    )
    return _bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(repeated(h)))


def measures(text: Column) -> Column:
    """Counts of one text as a struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    kept = {name: F.char_length(F.regexp_replace(text, f"[^{chars}]+", "")) for name, chars in _CLASSES.items()}
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{_SPACE}]"))
    common = F.array(*[F.lit(w) for w in COMMON_WORDS])

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            _bound(F.filter(words, lambda w: w.isin(*COMMON_WORDS)),
                   lambda found: F.transform(common, lambda c: F.size(F.filter(found, lambda w: w == c)))).alias("common"),
        )

    return F.struct(
        F.char_length(text).alias("chars"),
        F.array(*kept.values()).alias("classes"),
        _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _bound(F.regexp_extract_all(text, F.lit(f"[^{_SPACE}]+"), 0), of_words).alias("w"),
    )


def _shares(parts: Column, whole: Column) -> Column:
    """The parts and what they leave of the whole, as shares of one."""
    rest = whole - F.aggregate(parts, F.lit(0), lambda total, part: total + part)
    return F.transform(F.array_append(parts, rest), lambda part: part / F.greatest(whole, F.lit(1)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, from 0 to 1, of two arrays of shares."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, term: total + term) / 2, F.lit(0.0)))


def _references(measured: DataFrame) -> DataFrame:
    """One row whose map ``references`` has the average character and word shares of each labelled language."""

    def averages(column: str, size: int) -> Column:
        return F.array(*[F.avg(F.col(column)[i]) for i in range(size)]).alias(column)

    languages = measured.where(~F.col("base_failed") & F.col("lang").isNotNull()).groupBy("lang").agg(
        averages("character_shares", len(_CLASSES) + 1), averages("word_shares", len(COMMON_WORDS) + 1))
    return languages.agg(F.map_from_entries(F.collect_list(F.struct("lang", F.struct("character_shares", "word_shares")))).alias("references"))


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: its counts, base_failed, two distances and kept.

    Needs doc_id, text and lang.  ``text_key`` is the hash of the text, so
    that a verdict finds its row again where a doc_id repeats.  A null or
    empty text fails the length rule.  A distance is that to the labelled
    language, or to the nearest one if that is too far or there is no label.  Without any language label there are
    no references, the distances are null and the fixed rules decide alone.
    """
    m = F.col("m")
    measured = saved(documents.select(
        "doc_id", "lang", F.xxhash64("text").alias("text_key"), measures(F.col("text")).alias("m")
    ).select(
        "doc_id", "lang", "text_key", m["w"]["n_words"].alias("n_words"),
        (m["chars"] - m["classes"][1]).cast("long").alias("word_chars"), m["classes"][0].cast("long").alias("n_symbols"),
        m["n_dup_lines"].alias("n_dup_lines"), m["w"]["n_repeat_words"].alias("n_repeat_words"),
        _shares(m["classes"], m["chars"]).alias("character_shares"),
        _shares(m["w"]["common"], m["w"]["n_words"].cast("int")).alias("word_shares"),
    ).withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                 | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))))
    references = F.col("references")

    def nearest(column: str, most: float) -> Column:
        reference = F.try_element_at(references, F.col("lang"))
        own = F.when(reference.isNotNull(), jensen_shannon(F.col(column), reference[column]))
        distances = F.transform(F.map_values(references), lambda r: jensen_shannon(F.col(column), r[column]))
        return F.when(own <= most, own).otherwise(F.array_min(distances))

    def near(distance: str, most: float, least_words: int) -> Column:
        return F.coalesce(F.col(distance) <= most, F.lit(True)) | (F.col("n_words") < least_words)

    # One row of a few hundred bytes per language.
    return measured.crossJoin(F.broadcast(_references(measured))).withColumns({
        "character_distance": nearest("character_shares", MOST_CHARACTER_DISTANCE),
        "word_distance": nearest("word_shares", MOST_WORD_DISTANCE),
    }).withColumn("kept", ~F.col("base_failed")
                  & near("character_distance", MOST_CHARACTER_DISTANCE, LEAST_WORDS_FOR_CHARACTERS)
                  & near("word_distance", MOST_WORD_DISTANCE, LEAST_WORDS_FOR_COMMON)
                  ).drop("character_shares", "word_shares", "lang", "references")


def passing_documents(documents: DataFrame) -> DataFrame:
    """The documents, all columns, that the quality rules keep."""
    rejected = quality_verdicts(documents).where("not kept").select("doc_id", "text_key")
    return documents.join(
        rejected, documents["doc_id"].eqNullSafe(rejected["doc_id"]) & (F.xxhash64(documents["text"]) == rejected["text_key"]), "left_anti")
