"""Daily job quota use against the warehouse's daily limits.

Loads are counted per destination table and day (limit 1,500 by default)
and loads, copies and exports per job project and day (100,000 each).  A load
counts in both scopes, so never add rows across ``quota_scope``.

Plan shape: one scan of the job log.  Each load row is expanded into its
table row and its project row (a copy or export into its project row only),
and one aggregation with map-side partial counts produces every quota row.
The published SQL scans the log once per branch; this plan scans it once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.functions import creation_date, dotted_ref, quota_percent
from ledgerlens.session import prepare
from ledgerlens.sources.tables import read_jobs, scoped_jobs

QUOTA_COLUMNS = [
    "creation_date", "project_id", "dataset_id", "table_id", "source_ref",
    "job_count", "quota_utilization_percent", "quota_scope", "job_type",
]


def _project_limit(config: ReportConfig) -> F.Column:
    job_type = F.col("job_type")
    return (
        F.when(job_type == "LOAD", F.lit(config.load_jobs_per_project_per_day))
        .when(job_type == "COPY", F.lit(config.copy_jobs_per_project_per_day))
        .otherwise(F.lit(config.export_jobs_per_project_per_day))
    )


def quota_report(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG, by: Sequence[str] = ()) -> DataFrame:
    """Quota rows per day, job type and table (loads) or project, and per further job columns ``by``."""
    counted = scoped_jobs(jobs, config).where(
        F.col("job_type").isin("LOAD", "COPY", config.export_job_type)
    )
    null_text = F.lit(None).cast("string")
    table_scope = F.struct(
        F.lit("table").alias("quota_scope"),
        F.col("destination_table.project_id").alias("scope_project"),
        F.col("destination_table.dataset_id").alias("scope_dataset"),
        F.col("destination_table.table_id").alias("scope_table"),
        F.lit(config.load_jobs_per_table_per_day).alias("quota_limit"),
    )
    project_scope = F.struct(
        F.lit("project").alias("quota_scope"),
        F.col("project_id").alias("scope_project"),
        null_text.alias("scope_dataset"),
        null_text.alias("scope_table"),
        _project_limit(config).alias("quota_limit"),
    )
    scopes = F.when(F.col("job_type") == "LOAD", F.array(table_scope, project_scope)).otherwise(
        F.array(project_scope)
    )
    expanded = counted.select(
        *by,
        creation_date(F.col("creation_time")).alias("creation_date"),
        "job_type",
        "job_id",
        F.inline(scopes),
    )
    grouped = expanded.groupBy(
        *by, "creation_date", "quota_scope", "scope_project", "scope_dataset", "scope_table",
        "job_type", "quota_limit",
    ).agg(F.count("job_id").alias("job_count"))
    source_ref = F.when(
        F.col("quota_scope") == "table",
        dotted_ref(F.col("scope_project"), F.col("scope_dataset"), F.col("scope_table")),
    ).otherwise(F.col("scope_project"))
    return grouped.select(
        *by,
        "creation_date",
        F.col("scope_project").alias("project_id"),
        F.col("scope_dataset").alias("dataset_id"),
        F.col("scope_table").alias("table_id"),
        source_ref.alias("source_ref"),
        F.col("job_count").cast("bigint").alias("job_count"),
        quota_percent(F.col("job_count"), F.col("quota_limit")).alias("quota_utilization_percent"),
        "quota_scope",
        "job_type",
    )


def quotas_near_limit(quota_rows: DataFrame, threshold_percent: float = 80.0) -> DataFrame:
    """Quota rows whose utilization reaches the threshold, columns unchanged."""
    return quota_rows.where(F.col("quota_utilization_percent") >= F.lit(float(threshold_percent)))


def run_quota_report(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Read the job log of an export folder and build the quota report."""
    prepare(spark)
    return quota_report(read_jobs(spark, export_dir), config)


def run_quotas_near_limit(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG,
                          threshold_percent: float = 80.0) -> DataFrame:
    """Quota rows at or above the threshold (80 percent by default)."""
    return quotas_near_limit(run_quota_report(spark, export_dir, config), threshold_percent)
