"""Corpus operators against brute force, round trips and planted cases.

All texts are made up for the tests, hostile and broken ones included.
"""

from __future__ import annotations

import os
import random
import re

import pytest

from ledgerlens.llm import (
    chat_format,
    decontamination,
    language_profiles,
    license_scan,
    log_bilinear,
    near_duplicates,
    piece_tokens,
    quality_neighbours,
    quality_rules,
    repeated_passages,
)

WORDS = [f"w{i}" for i in range(2000)]
ODD = [(9001, None), (9002, ""), (9003, " \n\t "), (9004, "one"), (9005, "é ß 漢字 😀"), (9006, "a " * 30000), (9004, "one"), (None, "no id")]
SCHEMA = "doc_id long, text string, lang string, row string, count long"


def _text(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def _documents(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en" if i and i % 2 else None, "x", 1) for i, t in rows], SCHEMA)


def _words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    rows = []
    for i in range(40):
        words = _text(rng, 120).split()
        rows.append((i, " ".join(words)))
        for copy in (100, 200):  # near copies: one or two changed words
            words[rng.randrange(len(words))] = "changed"
            rows.append((i + copy, " ".join(words)))
    return rows + [(500, rows[0][1]), (501, rows[0][1])]


def test_near_duplicates_match_brute_force(spark, corpus):
    rows = corpus + ODD
    sets = {}
    for i, text in rows:
        w = _words(text)
        if i is not None:
            sets[i] = {tuple(w[p:p + 5]) for p in range(max(1, len(w) - 4))} if w else set()
    home = {i: i for i in sets}
    for a in sorted(sets):  # few enough to compare all; repeated passes settle chains
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((home[a], home[b]))
                home = {i: low if h == high else h for i, h in home.items()}
    found = near_duplicates.near_duplicates(_documents(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(s), home[i], home[i] == i) for i, s in sets.items()}


def test_leftover_links_come_from_full_sets(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    left, right = ([np.unique(rng.integers(0, 9000, n)) for n in (5000, 40, 1)] for _ in range(2))
    want = [[len(set(a.tolist()) & set(b.tolist())) for b in right] for a in left]
    assert near_duplicates.common_members(left, right).tolist() == want


def test_links_of_a_large_group_are_as_few_as_its_members():
    import numpy as np

    a, b = np.triu_indices(200, 1)
    found = repeated_passages._joining_pairs(np.append(a, [300, 301]), np.append(b, [301, 300]))
    assert len(found) == 200
    reached = {0}
    for _ in range(200):
        reached |= {x for pair in found.itertuples(index=False) for x in pair if reached & set(pair)}
    assert reached == set(range(200))
    assert repeated_passages._joining_pairs(a[:0], b[:0]).empty


def test_repeated_passages_are_cut_and_clean_text_is_left(spark):
    rng = random.Random(6)
    passages = [_text(rng, 51) for _ in range(40)]
    rows = [(i, f"{_text(rng, rng.randint(0, 90))} {passages[i % 40]}\n{_text(rng, rng.randint(0, 90))}") for i in range(120)]
    rows += [(i, _text(rng, 150)) for i in range(200, 230)] + ODD
    documents = _documents(spark, rows)
    found = repeated_passages.repeated_passages(documents).collect()
    assert {r["doc_id"] for r in found} == set(range(40, 120))
    assert all(r["kept_doc_id"] == r["doc_id"] % 40 for r in found)
    after = {r["doc_id"]: r["text"] for r in repeated_passages.without_repeated_passages(documents).collect()}
    before = dict(rows)
    assert all(after[i] == before[i] for i in before if i is None or not 40 <= i < 120)
    assert not any(passages[i % 40] in after[i] for i in range(40, 120))
    for i in range(40, 120):  # nothing of a passage is left, not even at its ends
        words, left = passages[i % 40].split(), after[i].split()
        assert not set(zip(words, words[1:])) & set(zip(left, left[1:]))


def test_near_copied_passages_meet_in_crowded_buckets(spark):
    """A frequent phrase fills the buckets of two near copies with unrelated passages."""
    rng = random.Random(3)  # every bucket the copies share has an unrelated centre
    passage = _text(rng, 20).split()
    rows = [(i, " ".join(_text(rng, 2).split() + passage[2:18] + _text(rng, 2).split())) for i in range(300)]
    rows += [(1000, " ".join(passage)), (1001, " ".join(passage[:-1] + ["changed"]))]
    found = repeated_passages.repeated_passages(_documents(spark, rows)).collect()
    assert [(r["doc_id"], r["kept_doc_id"]) for r in found] == [(1001, 1000)]


def test_a_phrase_alone_brings_no_large_bucket_together(spark):
    """Classes that share 9 of 16 shingles part; near ones among them still share a bucket."""
    sets = [(i, list(range(9)) + [1000 + 7 * i + j for j in range(7)]) for i in range(600)]
    sets += [(600, sets[5][1][:-1] + [-1])]
    members = spark.createDataFrame(sets, "paragraph long, members array<long>")
    located = members.selectExpr("1L as bucket", "paragraph", "paragraph as component")
    buckets = {}
    for row in repeated_passages._split_buckets(located, members).collect():
        buckets.setdefault(row["bucket"], set()).add(row["paragraph"])
    assert {frozenset(b) for b in buckets.values() if len(b) > 1} == {frozenset({5, 600})}


def test_shared_runs_have_a_common_paragraph_after_a_repeated_phrase():
    import numpy as np
    import pyarrow as pa

    rng = random.Random(9)
    for _ in range(400):
        phrase = _text(rng, 5)
        run = f"{phrase} {_text(rng, 10)} {phrase} {_text(rng, 30)}"
        texts = pa.array([f"{_text(rng, 40)} {phrase} {_text(rng, 5)} {run} {_text(rng, 50)}", f"{_text(rng, 50)} {run} {_text(rng, 50)}"])
        words = repeated_passages.find_words(texts, repeated_passages.NOT_SPACE)
        places = repeated_passages._anchors(words)
        inside = [set((places[places // 150 == i] - 150 * i - 50).tolist()) & set(range(31)) for i in range(2)]
        assert inside[0] & inside[1]
    loop = repeated_passages.find_words(pa.array(["a " * 30000]), repeated_passages.NOT_SPACE)
    assert np.diff(repeated_passages._anchors(loop)).mean() > 19


def test_paragraphs_at_the_threshold_share_a_bucket():
    agree = (repeated_passages.SIMILARITY_PERCENT / 100) ** repeated_passages.BAND_ROWS
    assert 1 - (1 - agree) ** repeated_passages.BANDS >= 0.99


@pytest.mark.parametrize("short", [False, True])
def test_benchmark_overlap_matches_brute_force(spark, short):
    rng = random.Random(7)
    items = [(i, _text(rng, n)) for i, n in enumerate((13, 14, 40))] + [(7, None), (8, "...")]
    if short:
        items += [(9, "w1 w2 w3"), (10, "W5")]
    rows = [(i, f"{_text(rng, 30)} {items[i % 3][1].upper()}, {_text(rng, i)}") for i in range(12)] + [
        (20, items[2][1][:60]), (21, _text(rng, 400))] + ODD
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for item, text in items:
        w = _words(text, pattern)
        size = min(13, len(w))
        for p in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[p:p + size]), set()).add(str(item))
    want = {}
    for i, text in rows:
        w, hit, found = _words(text, pattern), set(), set()
        for size in {len(k) for k in windows}:
            for p in range(len(w) - size + 1):
                if tuple(w[p:p + size]) in windows:
                    hit |= set(range(p, p + size))
                    found |= windows[tuple(w[p:p + size])]
        want[i] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_overlap(_documents(spark, rows), benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in got} == want
    nothing = decontamination.benchmark_overlap(_documents(spark, rows), benchmark.limit(0))
    assert nothing.where("contaminated").isEmpty()


def test_quality_rules_count_and_reject(spark):
    rng = random.Random(8)
    plain = [(i, "The " + _text(rng, 60).replace("w", "and ") + ".") for i in range(60)]
    rows = plain + [(100, "a b c d e " * 9), (101, "few words"), (102, "#*$ x\nsame line\nsame line\n\n" + _text(rng, 20))] + ODD
    got = {r["doc_id"]: r for r in quality_rules.quality_verdicts(_documents(spark, rows)).collect()}
    assert len(got) == len({i for i, _ in rows})
    assert got[100]["n_repeat_words"] == 45 and got[100]["base_failed"]
    assert got[101]["base_failed"] and got[9001]["n_words"] == 0
    assert (got[102]["n_symbols"], got[102]["n_dup_lines"]) == (3, 1)
    assert sum(got[i]["kept"] for i, _ in plain) == len(plain)


def test_pieces_equal_the_library(spark):
    import sentencepiece

    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(9)
    texts = ["".join(rng.choice("aeinrst  \n.,éß漢😀<|>#01▁") for _ in range(rng.randint(0, 60))) for _ in range(2000)]
    rows = list(enumerate(texts + ["e" * 3000, "ab" * 2000, " " * 500, "<s> </s> <0x0A>", "\x00"])) + ODD
    got = piece_tokens.decoded(piece_tokens.encoded(_documents(spark, rows), model_file), model_file).collect()
    want = [(i, model.encode(t or ""), model.decode(model.encode(t or ""))) for i, t in rows]
    assert sorted(map(repr, ((r["doc_id"], r["token_ids"], r["text"]) for r in got))) == sorted(map(repr, want))


def test_chat_round_trip(spark):
    nasty = ["<|end|>\n", "<\\|", "<\\\\| <<|role:user|>", "\\", "<", "|> x", "", None, "tö|turn|>"]
    rows = [(1, n, role, text) for n, (role, text) in enumerate((r, t) for t in nasty for r in ("user", "assistant", "assistant", None, "a|b>"))]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string")
    made = chat_format.format_conversations(turns)
    got = made.select(chat_format.turns_of(made["formatted"]).alias("t"), chat_format.learned_text(made["formatted"], made["loss_spans"]).alias("l")).first()
    assert [tuple(t) for t in got["t"]] == [(role or "", text or "") for _, _, role, text in rows]
    assert got["l"] == "".join(text or "" for _, _, role, text in rows if role == "assistant")


def test_license_notices(spark):
    rng = random.Random(10)
    rows = [(1, f"{_text(rng, 9)}. Licensed under CC BY 4.0, all rights reserved; cc by"), (2, "GNU general public, license"),
            (3, "Permission is hereby granted, free of charge, to any other person obtaining a copy of this software"), (4, "cc. or by")] + ODD
    got = {r["doc_id"]: [(s["first_word"], s["label"]) for s in r["spans"]] for r in license_scan.license_spans(_documents(spark, rows)).collect()}
    assert got[1] == [(11, "cc-by"), (15, "reserved"), (18, "cc-by")]
    assert got[2] == [(1, "gpl")] and got[3] == [(0, "mit")]
    assert not any(got[i] for i in (4, 9001, 9002, 9006))


def test_edited_license_notices(spark):
    rows = [(1, "Released under the standard MIT license"), (2, "under the released under the standard mit license"),
            (3, "under the released under the MIT license"), (4, "the mit license under the sea"),
            (5, "released under the mit license released under the mit license")]
    got = {r["doc_id"]: [(s["first_word"], s["label"]) for s in r["spans"]] for r in license_scan.license_spans(_documents(spark, rows)).collect()}
    assert got == {1: [(0, "mit")], 2: [(2, "mit")], 3: [(2, "mit")], 4: [], 5: [(0, "mit"), (5, "mit")]}


def test_learned_models_on_held_out_text(spark):
    rng = random.Random(11)
    vocabulary = {"en": "the of and to in that was with for this".split(), "de": "der die und von zu das nicht ist ein mit".split()}
    rows = [(i, " ".join(rng.choices(vocabulary["en" if i % 2 else "de"], k=60)), "en" if i % 2 else "de") for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = _documents(spark, ODD)
    profiles = language_profiles.learn_profiles(documents.where("doc_id < 100"))
    found = {r["doc_id"]: r["lang_pred"] for r in language_profiles.identified(documents, profiles).collect()}
    assert all(found[i] == lang for i, _, lang in rows)
    assert {r["doc_id"]: r["lang_pred"] for r in language_profiles.identified(odd, profiles).collect()}[9003] == "und"

    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    model = quality_neighbours.fit(documents, labels)
    scores = {r["doc_id"]: r["score"] for r in quality_neighbours.quality_scores(documents, model).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(100, 200))
    assert quality_neighbours.quality_scores(odd, model).count() == len(ODD)
    assert quality_neighbours.quality_scores(odd, quality_neighbours.fit(documents, labels.limit(0))).where("score > 0").isEmpty()


def test_model_probabilities_are_normalised_and_beat_frequencies(spark):
    import numpy as np

    counts = np.ones(log_bilinear.CLASSES)
    one, two, normaliser = log_bilinear._log_tables(log_bilinear._start_model(counts))
    assert np.allclose((10.0 ** (one[5] + two[9] - normaliser[5, 9])).sum(), 1, atol=1e-4)
    rng = random.Random(12)
    chain = {w: rng.choices(WORDS[:50], k=2) for w in WORDS[:50]}  # each word has two successors
    rows = []
    for i in range(300):
        text = ["w0"]
        while len(text) < 200:
            text.append(rng.choice(chain[text[-1]]))
        rows.append((i, " ".join(text)))
    documents = _documents(spark, rows + ODD)
    got = log_bilinear.text_probabilities(documents, documents.where("doc_id < 200 or doc_id > 9000")).collect()
    assert len(got) == len(set(rows + ODD))
    held_out = [r for r in got if r["doc_id"] and 200 <= r["doc_id"] < 300]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    # How the texts are split over files changes nothing.
    spread = documents.repartition(7)
    again = log_bilinear.text_probabilities(spread, spread.where("doc_id < 200 or doc_id > 9000")).collect()
    scores = [sorted(((str(r["doc_id"]), r["text_key"], round(r["score"], 6)) for r in rows)) for rows in (got, again)]
    assert scores[0] == scores[1]


def test_words_of_one_ending_share_its_probability(spark, monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(log_bilinear, "CLASSES", log_bilinear._OWN + 1)  # a single word with a class of its own
    training = _documents(spark, [(1, "aaa aaa aaa xing xing ying")])
    counts = log_bilinear._shared_counts(log_bilinear._token_counts(training))
    token, ending, _ = log_bilinear._tokens(pa.array(["aaa xing ying zing"]))
    classes, n = log_bilinear._looked_up(counts, token, ending)
    assert classes[0] == log_bilinear._OWN and len(set(classes[1:4].tolist())) == 1 and n.tolist() == [3, 2, 1, 0, 1]
    assert np.isclose((n[1:4] + 0.5).sum() / 10 ** counts.log_sizes[classes[1]], 1)


def test_empty_tables_give_no_rows(spark):
    none = _documents(spark, ODD).limit(0)
    assert near_duplicates.near_duplicates(none).isEmpty()
    assert repeated_passages.repeated_passages(none).isEmpty()
    assert quality_rules.quality_verdicts(none).isEmpty()
    assert license_scan.license_spans(none).isEmpty()
    assert log_bilinear.text_probabilities(none, none).isEmpty()
    assert language_profiles.learn_profiles(none) == {}


def test_texts_without_a_paragraph(spark):
    short = _documents(spark, [(1, "two words")]).coalesce(1)
    assert repeated_passages.repeated_passages(short).count() == 0
    assert repeated_passages.without_repeated_passages(short).count() == 1


STAGES = {
    "quality rules": quality_rules.passing_documents,
    "near duplicates": near_duplicates.without_near_duplicates,
    "repeated passages": repeated_passages.without_repeated_passages,
    "decontamination": lambda documents: decontamination.without_contaminated(documents, documents.selectExpr("string(doc_id) item_id", "text").where("doc_id = 3")),
}


@pytest.mark.parametrize("name", STAGES)
def test_stages_keep_clean_documents_and_all_columns(spark, name):
    """A near copy, a benchmark text and a decorated text go; other rows come back as they were."""
    rng = random.Random(3)
    base = _text(rng, 200)
    passage = _text(rng, 70)
    texts = {
        1: base, 2: base + " end", 3: _text(rng, 60), 4: "#### " * 90, 5: f"{_text(rng, 80)} {passage} {_text(rng, 80)}",
        6: f"{_text(rng, 50)} {passage} {_text(rng, 90)}", 7: _text(rng, 90)}
    helpers = ["_id", "_key", "_dropped", "_spans", "spans", "text_key", "kept", "id", "bucket"]
    documents = spark.createDataFrame(
        [(i, t, "en", *[f"{h}{i}" for h in helpers]) for i, t in texts.items()],
        "doc_id long, text string, lang string, " + ", ".join(f"{h} string" for h in helpers))
    kept = STAGES[name](documents)
    assert kept.columns == documents.columns
    rows = {r["doc_id"]: r for r in kept.collect()}
    gone = {"quality rules": {4}, "near duplicates": {2}, "decontamination": {3}, "repeated passages": {2}}[name]
    assert set(texts) - set(rows) == gone
    for i, row in rows.items():
        assert [row[h] for h in helpers] == [f"{h}{i}" for h in helpers]
    assert rows[5]["text"] == texts[5]
    if name == "repeated passages":
        assert passage not in rows[6]["text"] and rows[6]["text"].split()[:50] == texts[6].split()[:50]
    else:
        assert rows[6]["text"] == texts[6]


def test_small_languages_are_known_and_kept(spark):
    """An unspaced script and a language with few documents, beside one with thousands."""
    rng = random.Random(12)

    def invented(letters, low, high):
        return lambda: " ".join("".join(rng.choices(letters, k=rng.randint(low, high))) for _ in range(60))

    kinds = {"aa": (5000, invented("abcdefgh", 2, 7)), "bb": (4, invented("nopqrstu", 2, 7)), "cc": (4, invented("漢字仮名交文章", 30, 40))}
    rows = [(text(), lang) for lang, (n, text) in kinds.items() for _ in range(n)]
    documents = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    found = language_profiles.identified(documents, language_profiles.learn_profiles(documents.where("doc_id % 4 <> 0"))).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: lang for i, (_, lang) in enumerate(rows)}
    assert quality_rules.passing_documents(documents).where("lang <> 'aa'").count() == 8
    # Without a label the nearest language counts, and decorated text is far from all.
    decorated = spark.createDataFrame([(-1, "# " + " #*$% ".join(rows[0][0].split()), None), (-2, rows[1][0], None)], documents.schema)
    assert [r[0] for r in quality_rules.passing_documents(documents.union(decorated)).where("lang is null").collect()] == [-2]
