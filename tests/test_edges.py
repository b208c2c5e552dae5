"""Boundary cases of the reports, with the expected rows written out.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.operators.rows import distinct_rows
from ledgerlens.plans.job_activity import user_sessions
from ledgerlens.plans.jobs_report import with_recurrence
from ledgerlens.plans.recommendations import recommendations_report
from ledgerlens.plans.table_activity import run_unread_tables
from ledgerlens.sources.ingest import publish_version
from ledgerlens.sources.publish import append_run_counts, publish_report
from ledgerlens.sources.tables import read_jobs, read_recommendations

T0 = dt.datetime(2024, 3, 1, 23, 50, tzinfo=dt.timezone.utc)


def _rows(spark, schema, rows):
    return spark.createDataFrame([dict.fromkeys(schema.fieldNames()) | r for r in rows], schema)


def _jobs_at(spark, sf001, times):
    base = {"project_id": "p", "region": "us", "state": "DONE", "priority": "BATCH", "user_email": "a@x", "job_type": "LOAD"}
    schema = read_jobs(spark, sf001).schema
    return _rows(spark, schema, [base | {"job_id": f"j{i}", "creation_time": t} for i, t in enumerate(times)])


def test_rows_one_microsecond_apart_are_distinct(spark, sf001):
    jobs = _jobs_at(spark, sf001, [T0]).withColumn("job_id", F.lit("same"))
    later = jobs.withColumn("creation_time", F.col("creation_time") + F.expr("INTERVAL 0.000001 SECOND"))
    assert distinct_rows(jobs.union(later).union(jobs), ["job_id"]).count() == 2


@pytest.mark.parametrize(("extra", "sessions"), [(dt.timedelta(0), [2]), (dt.timedelta(microseconds=1), [1, 1])])
def test_session_ends_only_after_more_than_the_gap(spark, sf001, extra, sessions):
    jobs = _jobs_at(spark, sf001, [T0, T0 + dt.timedelta(minutes=30) + extra])
    found = user_sessions(jobs, ReportConfig(region="us")).orderBy("session_start").collect()
    assert [r["jobs"] for r in found] == sessions


def test_overview_needs_valid_json(spark, sf001):
    texts = {'{"overview":"a"}': "a", '{"overview":{"b":1}} ': '{"b":1}', '{"overview":"a"} xyz': None, "{'overview':'a'}": None,
             '{"overview":"a"},{}': None, "{}": None, None: None}
    schema = read_recommendations(spark, sf001).schema
    rows = [{"recommendation_id": str(i), "description": str(i), "state": "ACTIVE", "additional_details": t} for i, t in enumerate(texts)]
    found = recommendations_report(_rows(spark, schema, rows)).orderBy("description").collect()
    assert [r["overview"] for r in found] == list(texts.values())


def test_published_version_holds_only_its_own_rows(spark, scratch):
    table, folder = f"ledgerlens.version_{uuid.uuid4().hex}", os.path.join(scratch, uuid.uuid4().hex)
    both = spark.createDataFrame([("us", 1), ("eu", 2)], "region string, n int")
    publish_version(both, table, f"{folder}/1")
    assert publish_version(both.where("region = 'us'"), table, f"{folder}/2").collect() == [("us", 1)]


def test_reports_replace_and_run_counts_append(spark):
    namespace, rows = f"edges_{uuid.uuid4().hex}", spark.range(3)
    assert [publish_report(rows, namespace, "report") for _ in range(2)] == [3, 3]
    assert [append_run_counts(rows, namespace, "counts").count() for _ in range(2)] == [3, 3]
    assert spark.table(f"{namespace}.counts").count() == 6


def test_project_scope_lists_only_that_projects_tables(spark, sf001):
    project = read_jobs(spark, sf001).groupBy("project_id").count().orderBy(F.desc("count")).first()[0]
    tables = run_unread_tables(spark, sf001, ReportConfig(scope="PROJECT", project=project))
    assert {r[0] for r in tables.select("project_id").distinct().collect()} <= {project}


def test_recurrence_counts_distinct_jobs_of_hot_rare_and_missing_texts(spark):
    rows = [("a", "hot"), ("b", "hot"), ("b", "hot"), ("c", "rare"), ("d", None), ("e", None)]
    jobs = spark.createDataFrame(rows, "job_id string, query string").withColumn("creation_time", F.lit(T0))
    got = with_recurrence(jobs, hot_rows=2).select("job_id", "query", "recurrence_count").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(job, text, 1 if text == "rare" else 2) for job, text in rows], key=str)
