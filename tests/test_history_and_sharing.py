"""The storage history and the shareable job log, on made-up rows with written-out results."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random
import re
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.sql_text import masked_text
from ledgerlens.schemas import schema_of
from ledgerlens.sources.shared_log import pseudonym, run_shareable_job_log
from ledgerlens.sources.storage_history import merge_snapshot, snapshot_sizes, storage_at

CREATED = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _snapshot(spark, sizes, deleted=()):
    schema = schema_of("table_storage")
    row = dict.fromkeys(schema.fieldNames()) | {"project_id": "p", "table_schema": "d", "region": "us", "creation_time": CREATED}
    rows = [row | {"table_name": name, "total_logical_bytes": size, "deleted": name in deleted or None} for name, size in sizes.items()]
    return spark.createDataFrame(rows, schema)


def _periods(history):
    return {(r["table_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["logical_bytes"]) for r in history.collect()}


def test_history_keeps_runs_of_equal_sizes(spark):
    name = f"history.h{uuid.uuid4().hex}"
    snapshots = [{"a": 1, "b": None, "c": 5}, {"a": 1, "b": None}, {"a": 2, "b": 3, "c": 5}, {"a": 1, "b": 3, "gone": 1}]
    for day, sizes in enumerate(snapshots, 1):
        history = merge_snapshot(_snapshot(spark, sizes, deleted={"gone"}), f"2024-06-{day:02d} 00:00:00", name)
    expected = {("a", 1, 3, 1), ("a", 3, 4, 2), ("a", 4, None, 1), ("b", 1, 3, None), ("b", 3, None, 3), ("c", 1, 2, 5), ("c", 3, 4, 5)}
    assert _periods(history) == expected and history.count() == len(expected)
    for day, sizes in enumerate(snapshots, 1):
        found = {r["table_id"]: r["logical_bytes"] for r in storage_at(history, f"2024-06-{day:02d} 12:00:00").collect()}
        assert found == {t: s for t, s in sizes.items() if t != "gone"}
    again = merge_snapshot(_snapshot(spark, snapshots[-1], deleted={"gone"}), "2024-06-04 00:00:00", name)
    assert _periods(again) == expected and again.count() == len(expected)
    with pytest.raises(ValueError, match="later snapshot"):
        merge_snapshot(_snapshot(spark, {"a": 1}), "2024-06-02 00:00:00", name)
    corrected = merge_snapshot(_snapshot(spark, snapshots[2]), "2024-06-04 00:00:00", name)
    assert ("a", 3, None, 2) in _periods(corrected.where("table_id = 'a'"))


def test_empty_first_snapshot(spark):
    name = f"history.h{uuid.uuid4().hex}"
    assert merge_snapshot(_snapshot(spark, {"a": 1}).limit(0), "2024-06-01 00:00:00", name).count() == 0
    assert _periods(merge_snapshot(_snapshot(spark, {"a": 1}), "2024-06-02 00:00:00", name)) == {("a", 2, None, 1)}
    assert snapshot_sizes(_snapshot(spark, {"a": 1})).count() == 1


@pytest.mark.parametrize("text, masked", [
    (None, None),
    ("", ""),
    ("  SELECT\t1,\r\n 2.5e3 ", "SELECT ?, ?"),
    ("a1 _2 é3 4x5.6 1e-5", "a1 _2 é3 ? ?-?"),
    ("x = 'it''s' AND y='a\\'b' -- 'secret\nOR z=\"#\"", "x = ?? AND y=? OR z=?"),
    ("SELECT/* 1 */*/**/FROM `p 1.d--x` # end", "SELECT * FROM `p 1.d--x`"),
    ("a - b / c 'open 1", "a - b / c ?"),
    ("  `open  2  ", "`open  2  "),
    ("/* never closed 'x' 1", ""),
])
def test_masked_text(spark, text, masked):
    assert spark.createDataFrame([(text,)], "q string").select(masked_text(F.col("q"))).first()[0] == masked


def _masked_by_hand(text):
    out, i = [], 0
    while i < len(text):
        c = text[i]
        if c in "'\"`":
            j = i + 1
            while j < len(text) and text[j] != c:
                j += 2 if text[j] == "\\" else 1
            out.append((text[i:j + 1], True) if c == "`" else ("?", False))
            i = j + 1
        elif c == "#" or text.startswith("--", i):
            i = text.find("\n", i) if "\n" in text[i:] else len(text)
            out.append((" ", False))
        elif text.startswith("/*", i):
            end = text.find("*/", i + 2)
            i = len(text) if end < 0 else end + 2
            out.append((" ", False))
        elif c in "0123456789" and not (i and (text[i - 1].isalnum() or text[i - 1] == "_")):
            while i < len(text) and (text[i].isalnum() or text[i] in "_."):
                i += 1
            out.append(("?", False))
        else:
            out.append((" " if c in " \t\r\n" else c, False))
            i += 1
    kept = []
    for part, name in out:
        if part != " " or name or (kept and kept[-1] != (" ", False)):
            kept.append((part, name))
    while kept and kept[-1] == (" ", False):
        kept.pop()
    return "".join(part for part, _ in kept)


def test_masked_text_equals_a_scan_by_character(spark):
    draw = random.Random(5)
    texts = ["".join(draw.choices("ab1 2.\n\t'\"`\\#-/*_é", k=draw.randrange(30))) for _ in range(5000)]
    texts.append("x" * 300_000 + "'" + "y 1 " * 100_000 + "' -- " + "z" * 300_000 + "\n" + "1 - 2 / " * 50_000)
    rows = spark.createDataFrame([(t,) for t in texts], "q string").select("q", masked_text(F.col("q"))).collect()
    wrong = [(q, m, _masked_by_hand(q)) for q, m in rows if m != _masked_by_hand(q)]
    assert not wrong, [tuple(t[:100] for t in w) for w in wrong[:3]]


def test_pseudonyms_are_keyed_hashes(spark):
    secret = "a made-up secret for the test"
    rows = spark.createDataFrame([("é@x",), ("É@x",), (None,)], "e string").select(pseudonym(F.col("e"), secret)).collect()
    assert [r[0] for r in rows] == [hmac.new(secret.encode(), e.encode(), hashlib.sha256).hexdigest() for e in ("é@x", "É@x")] + [None]
    with pytest.raises(ValueError, match="secret"):
        pseudonym(F.col("e"), "short")


def test_shareable_log_is_replaced_and_keeps_costs(spark, sf001, monkeypatch):
    monkeypatch.setenv("LEDGERLENS_PSEUDONYM_SECRET", "a made-up secret for the test")
    first, second = (run_shareable_job_log(spark, sf001).agg(
        F.count(F.lit(1)), F.sum("total_bytes_billed"), F.sum(F.xxhash64("user_key", "masked_query") % 1000)).first() for _ in range(2))
    assert first == second
    log = spark.table("ledgerlens_shared.job_log")
    assert not [r for r in log.where("masked_query IS NOT NULL").select("masked_query").limit(500).collect() if re.search(r"--|'|\"", re.sub("`[^`]*`", "", r[0]))]
