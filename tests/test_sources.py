"""Ingest, upserts and publishing: validation, idempotence and replacement."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.sources.ingest import IngestPaths, ingest_job_log, ingest_storage_snapshot, read_job_table
from ledgerlens.sources.publish import install_reports, publish_report
from ledgerlens.sources.tables import read_jobs, read_recommendations, read_table_storage
from ledgerlens.sources.upsert import (
    latest_job_state,
    read_job_state,
    upsert_job_state,
    upsert_recommendations,
)


def _fresh(scratch: str, name: str) -> str:
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def test_publishing_splits_large_shuffles(spark):
    """A session with one shuffle partition still writes a large report with several tasks."""
    settings = {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
                "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    rows = spark.range(200_000).groupBy("id").agg(F.max(F.sha2(F.col("id").cast("string"), 256)).alias("text"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert publish_report(rows, "split_test", "large") == 200_000
        assert len(spark.table("split_test.large").inputFiles()) > 4
        assert {name: spark.conf.get(name) for name in settings} == settings
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_job_log_ingest_quarantines_and_is_idempotent(spark, sf001, scratch):
    incoming = _fresh(scratch, "incoming")
    jobs = read_jobs(spark, sf001)
    first = jobs.limit(200)
    first.write.parquet(f"{incoming}/part-1.parquet")
    # Made-up broken rows for the test: a missing job id and a 1970 creation time.
    broken = first.limit(2).withColumn("job_id", F.when(F.lit(True), F.lit(None).cast("string")))
    epoch = first.limit(1).withColumn("creation_time", F.lit("1970-01-01 00:00:00").cast("timestamp"))
    broken.unionByName(epoch).unionByName(first.limit(3)).write.parquet(f"{incoming}/part-2.parquet")
    paths = IngestPaths.under(_fresh(scratch, "ingest"))

    ingest_job_log(spark, f"{incoming}/*", paths)
    loaded = read_job_table(spark, paths.table)
    assert loaded.count() == first.distinct().count()
    rules = {r["failed_rule"] for r in spark.read.parquet(paths.quarantine).collect()}
    assert rules == {"job_id is NULL", "creation_time not after history floor"}

    # A rerun over the same files, and a new file repeating old rows, add nothing.
    ingest_job_log(spark, f"{incoming}/*", paths)
    first.limit(10).write.parquet(f"{incoming}/part-3.parquet")
    ingest_job_log(spark, f"{incoming}/*", paths)
    assert read_job_table(spark, paths.table).count() == first.distinct().count()


def test_job_log_ingest_keeps_no_batch_in_memory(spark, sf001, scratch, monkeypatch):
    kept = []
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda rows, *level: kept.append(rows) or rows)
    incoming = _fresh(scratch, "incoming")
    read_jobs(spark, sf001).limit(20).write.parquet(f"{incoming}/part.parquet")
    ingest_job_log(spark, f"{incoming}/*", IngestPaths.under(_fresh(scratch, "ingest")))
    assert not kept


def test_job_log_ingest_fails_on_missing_columns(spark, sf001, scratch):
    incoming = _fresh(scratch, "incoming")
    read_jobs(spark, sf001).drop("labels").limit(5).write.parquet(f"{incoming}/part.parquet")
    with pytest.raises(ValueError, match="labels"):
        ingest_job_log(spark, f"{incoming}/*", IngestPaths.under(_fresh(scratch, "ingest")))


def test_storage_snapshot_replaces_whole_table(spark, sf001, scratch):
    table = f"ledgerlens.snapshot_{uuid.uuid4().hex}"
    versions = _fresh(scratch, "versions")
    storage = read_table_storage(spark, sf001)
    old = _fresh(scratch, "old")
    storage.limit(10).write.parquet(old)
    ingest_storage_snapshot(spark, old, table, versions)
    assert spark.table(table).count() == 10

    new = _fresh(scratch, "new")
    # Made-up invalid row for the test: a negative byte count.
    bad = storage.limit(1).withColumn("total_physical_bytes", F.lit(-1).cast("bigint"))
    storage.unionByName(bad).write.parquet(new)
    ingest_storage_snapshot(spark, new, table, versions)
    assert spark.table(table).count() == storage.count()


def _job_rows(spark, rows):
    schema = read_jobs(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001").schema
    full = [dict.fromkeys(schema.fieldNames()) | r for r in rows]
    return spark.createDataFrame(full, schema)


def test_job_state_prefers_done_and_ignores_replays(spark, scratch):
    t0 = dt.datetime(2024, 3, 1, 10, 0, 0)
    running = {"project_id": "p", "job_id": "j1", "region": "us", "state": "RUNNING", "creation_time": t0,
               "priority": "BATCH"}
    done = running | {"state": "DONE", "end_time": t0 + dt.timedelta(minutes=5), "total_bytes_billed": 7}
    other = running | {"job_id": "j2", "state": "PENDING"}
    table = f"ledgerlens.state_{uuid.uuid4().hex}"
    versions = _fresh(scratch, "state")

    upsert_job_state(_job_rows(spark, [done, other]), table, versions)
    upsert_job_state(_job_rows(spark, [running, running]), table, versions)
    once = _as_set(read_job_state(spark, table))
    upsert_job_state(_job_rows(spark, [running, done]), table, versions)
    assert _as_set(read_job_state(spark, table)) == once
    state = {r["job_id"]: r for r in read_job_state(spark, table).collect()}
    assert state["j1"]["state"] == "DONE" and state["j1"]["n_snapshots"] == 2
    assert state["j1"]["total_bytes_billed"] == 7
    assert state["j2"]["state"] == "PENDING" and state["j2"]["n_snapshots"] == 1
    batch = {r["job_id"]: r for r in latest_job_state(_job_rows(spark, [running, done, other])).collect()}
    assert batch["j1"]["state"] == "DONE" and batch["j1"]["n_snapshots"] == 2


def test_recommendation_upsert_keeps_newest(spark, sf001, scratch):
    recs = read_recommendations(spark, sf001)
    table = f"ledgerlens.recs_{uuid.uuid4().hex}"
    versions = _fresh(scratch, "recs")
    newer = recs.withColumn("last_updated_time", F.col("last_updated_time") + F.expr("INTERVAL 1 DAY")).withColumn(
        "state", F.lit("SUCCEEDED")
    )
    upsert_recommendations(newer, table, versions)
    after_newer = _as_set(spark.table(table))
    upsert_recommendations(recs, table, versions)
    upsert_recommendations(newer, table, versions)
    assert _as_set(spark.table(table)) == after_newer
    assert {r["state"] for r in spark.table(table).collect()} == {"SUCCEEDED"}


def test_install_reports_replaces_tables(spark, sf001):
    namespace = f"reports_{uuid.uuid4().hex[:8]}"
    config = ReportConfig(scope="PROJECT", project=read_jobs(spark, sf001).first()["project_id"])
    first = {r["report_name"]: r["row_count"] for r in install_reports(spark, sf001, namespace, config).collect()}
    second = {r["report_name"]: r["row_count"] for r in install_reports(spark, sf001, namespace, config).collect()}
    assert first == second
    assert set(first) == {
        "job_quota_utilization_region_us_by_PROJECT", "jobs_region_us_by_PROJECT",
        "recommendations_region_us_by_PROJECT", "storage_region_us_by_PROJECT",
    }
    for name, rows in first.items():
        assert spark.table(f"{namespace}.{name}").count() == rows
