"""Published dashboards hold, per project, what each summary gives in that project's scope."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.plans import job_activity, job_costs, storage_summaries, table_activity
from ledgerlens.plans.quota_report import run_quotas_near_limit
from ledgerlens.sources.publish import publish_project_dashboards
from ledgerlens.sources.tables import read_table_storage

SUMMARIES = {
    "cost_by_user_day": job_costs.run_cost_by_user_day,
    "jobs_by_type_day": job_activity.run_jobs_by_type_day,
    "top_queries": job_costs.run_top_queries,
    "quotas_near_limit": run_quotas_near_limit,
    "storage_by_dataset": storage_summaries.run_storage_by_dataset,
    "table_optimization_candidates": storage_summaries.run_table_optimization_candidates,
    "tables_near_partition_limit": storage_summaries.run_tables_near_partition_limit,
    "unread_tables": table_activity.run_unread_tables,
    "dataset_last_activity": table_activity.run_dataset_last_activity,
    "partitioning_impact": table_activity.run_partitioning_impact,
}


def _rounded(rows):
    """Rows as a multiset, with sums of doubles cut to digits that do not depend on their order."""
    return sorted(repr(tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r)) for r in rows)


def test_every_project_sees_its_own_scope(spark, sf001):
    # One load a day is enough to reach the limit that the test sets.
    config = ReportConfig(load_jobs_per_table_per_day=1)
    for _ in range(2):  # a rerun replaces everything
        counts = publish_project_dashboards(spark, sf001, "dashboards_test", config).collect()
    projects = read_table_storage(spark, sf001).where("region = 'us'").select("project_id").distinct().collect()
    projects = sorted(r[0] for r in projects if not r[0].startswith("sys-"))
    assert sorted((r["project_id"], r["summary_name"]) for r in counts) == sorted((p, s) for p in projects for s in SUMMARIES)
    assert {r["summary_name"] for r in counts if r["row_count"]} >= set(SUMMARIES) - {"tables_near_partition_limit"}
    published = {(r["project_id"], r["summary_name"]): r["row_count"] for r in counts}
    for project in (projects[0], projects[-1]):
        scope = ReportConfig(load_jobs_per_table_per_day=1, scope="PROJECT", project=project)
        for name, run in SUMMARIES.items():
            expected = run(spark, sf001, scope)
            own = spark.table(f"dashboards_test.{name}").where(F.col("dashboard_project") == project)
            assert _rounded(own.select(*expected.columns).collect()) == _rounded(expected.collect()), name
            assert published[project, name] == own.count()
