"""Dashboard summaries of every project at once, each from its own project's rows.

What a project sees are its own jobs, tables and options.  So instead of one
run per project, other projects' tables are struck from each job and the
summaries are grouped by project; ``PROJECT`` names the column that says
whose dashboard a row belongs to.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.plans.job_activity import jobs_by_type_day
from ledgerlens.plans.job_costs import cost_by_user_day, top_queries
from ledgerlens.plans.quota_report import quota_report, quotas_near_limit
from ledgerlens.plans.storage_report import storage_report
from ledgerlens.plans.storage_summaries import storage_by_dataset, table_optimization_candidates, tables_near_partition_limit
from ledgerlens.plans.table_activity import dataset_last_activity, partitioning_impact, unread_tables
from ledgerlens.session import checkpointed

PROJECT = "dashboard_project"


def own_tables_only(jobs: DataFrame) -> DataFrame:
    """The jobs without the tables of other projects that they read or wrote.

    The whole list stays in a column of its own, so that rows that differ
    only there remain different.
    """
    own = F.col("project_id")
    return jobs.withColumn("all_referenced_tables", F.col("referenced_tables")).withColumns({
        "referenced_tables": F.filter("referenced_tables", lambda t: t["project_id"] == own),
        "destination_table": F.when(F.col("destination_table.project_id") == own, F.col("destination_table")),
    })


def project_summaries(projects: DataFrame, jobs: DataFrame, table_storage: DataFrame, dataset_options: DataFrame,
                      config: ReportConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """The ten summaries by name, with the rows of all ``projects`` (``project_id``).

    Storage and options should hold one region.
    """
    jobs = jobs.join(projects, "project_id", "left_semi").withColumn(PROJECT, F.col("project_id"))
    tables = table_storage.join(projects, "project_id", "left_semi")
    own = own_tables_only(jobs)
    # The saving with the right sign; no other column depends on the switch.
    report = checkpointed(storage_report(tables, dataset_options, own, replace(config, corrected_physical_saving=True)))
    by_owner = {
        "storage_by_dataset": storage_by_dataset(report),
        "table_optimization_candidates": table_optimization_candidates(report),
        "tables_near_partition_limit": tables_near_partition_limit(tables, config),
        "unread_tables": unread_tables(tables, own, config),
        "dataset_last_activity": dataset_last_activity(tables, own, config),
        "partitioning_impact": partitioning_impact(tables, own, config),
    }
    return {
        "cost_by_user_day": cost_by_user_day(jobs, config, [PROJECT]),
        "jobs_by_type_day": jobs_by_type_day(jobs, config, [PROJECT]),
        "top_queries": top_queries(jobs, config, by=[PROJECT]),
        "quotas_near_limit": quotas_near_limit(quota_report(jobs, config, [PROJECT])),
    } | {name: rows.withColumn(PROJECT, F.col("project_id")) for name, rows in by_owner.items()}
