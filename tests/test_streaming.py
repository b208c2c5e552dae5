"""Streams over files arriving out of order, across restarts, equal the batch reports."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans.approximate import approx_daily_active_users
from ledgerlens.plans.job_activity import user_sessions
from ledgerlens.plans.job_costs import cost_by_project_day
from ledgerlens.plans.quota_report import quota_report
from ledgerlens.sources.tables import read_jobs
from ledgerlens.sources.upsert import latest_job_state, read_job_state
from ledgerlens.streaming import jobs as streaming_jobs
from ledgerlens.streaming.jobs import (
    StreamTarget,
    stream_approx_active_users,
    stream_cost_by_project_day,
    stream_job_state,
    stream_quota_usage,
    stream_user_sessions,
)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def arriving(spark, sf001, scratch):
    """Job log split into four files whose rows are not in time order."""
    folder = os.path.join(scratch, f"arriving-{uuid.uuid4().hex}")
    jobs = read_jobs(spark, sf001)
    parts = jobs.withColumn("_part", F.pmod(F.xxhash64("job_id"), F.lit(4)))
    for part in range(4):
        parts.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{folder}/staged/{part}")
    return folder, jobs


def _land(spark, folder, part):
    spark.read.parquet(f"{folder}/staged/{part}").coalesce(1).write.parquet(f"{folder}/incoming/file-{part}")


@pytest.fixture(params=[50, 2], ids=["appended", "compacted"])
def compact_every(request, monkeypatch):
    """Streams of four batches that never, or twice, fold superseded rows away."""
    monkeypatch.setattr(streaming_jobs, "COMPACT_EVERY", request.param)


def _run_in_two_halves(spark, folder, start):
    target = StreamTarget.fresh(spark, f"test_{uuid.uuid4().hex[:6]}")
    incoming = f"{folder}/incoming/*"
    _land(spark, folder, 3)
    _land(spark, folder, 1)
    start(incoming, target)
    _land(spark, folder, 0)
    _land(spark, folder, 2)
    start(incoming, target)
    start(incoming, target)
    return target


def test_stream_cost_equals_batch(spark, arriving):
    folder, jobs = arriving
    target = _run_in_two_halves(
        spark, folder, lambda i, t: stream_cost_by_project_day(spark, i, t, files_per_batch=1)
    )
    assert _rows(spark.table(target.table)) == _rows(cost_by_project_day(jobs))


def test_stream_quota_equals_batch(spark, arriving):
    folder, jobs = arriving
    target = _run_in_two_halves(spark, folder, lambda i, t: stream_quota_usage(spark, i, t, files_per_batch=1))
    assert _rows(spark.table(target.table)) == _rows(quota_report(jobs))


def test_stream_job_state_equals_batch(spark, arriving, compact_every):
    folder, jobs = arriving
    target = _run_in_two_halves(spark, folder, lambda i, t: stream_job_state(spark, i, t, files_per_batch=1))
    assert _rows(read_job_state(spark, target.table)) == _rows(latest_job_state(jobs))


def test_stream_sessions_equal_batch(spark, arriving, compact_every):
    folder, jobs = arriving
    target = _run_in_two_halves(spark, folder, lambda i, t: stream_user_sessions(spark, i, t, files_per_batch=1))
    assert _rows(spark.table(target.table)) == _rows(user_sessions(jobs))


def test_stream_active_users_equal_batch_sketches(spark, arriving):
    folder, jobs = arriving
    target = _run_in_two_halves(
        spark, folder, lambda i, t: stream_approx_active_users(spark, i, t, files_per_batch=1)
    )
    assert _rows(spark.table(target.table)) == _rows(approx_daily_active_users(jobs))
