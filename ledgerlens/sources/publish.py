"""Publishing the four reports as replaceable tables of a namespace.

For one region and one scope the reports are written as catalog tables named
``<report>_region_<region>_by_<scope>``.  Each write replaces the table, so
a rerun after a failure leaves exactly one full copy of each.  In
organization scope the dataset options are rebuilt from the organization's
projects on every run before the storage report reads them.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.plans.dashboards import PROJECT, project_summaries
from ledgerlens.plans.job_activity import job_log_quality_report
from ledgerlens.plans.jobs_report import jobs_report
from ledgerlens.plans.quota_report import quota_report
from ledgerlens.plans.recommendations import recommendations_report
from ledgerlens.plans.storage_report import storage_report
from ledgerlens.plans.storage_summaries import organization_dataset_options, organization_projects
from ledgerlens.session import checkpointed, fine_shuffles, prepare
from ledgerlens.sources.ingest import publish_partitioned, publish_version
from ledgerlens.sources.tables import (
    in_region,
    in_scope,
    read_dataset_options,
    read_jobs,
    read_recommendations,
    read_table_storage,
)

# Table name prefixes of the published reports.
REPORT_TABLES = {
    "quota": "job_quota_utilization",
    "jobs": "jobs",
    "recommendations": "recommendations",
    "storage": "storage",
}


def report_table_name(report: str, config: ReportConfig) -> str:
    return f"{REPORT_TABLES[report]}_region_{config.region}_by_{config.scope.upper()}"


def publish_report(df: DataFrame, namespace: str, name: str) -> int:
    """Create the namespace if missing, replace table ``name``, return its rows.

    Each run writes a folder of its own, so what a failed run left behind is
    never in the way.
    """
    folder = f"{_namespace_folder(df.sparkSession, namespace)}/{name}/{uuid.uuid4().hex}"
    with fine_shuffles(df.sparkSession):
        return publish_version(df, f"{namespace}.{name}", folder).count()


def _namespace_folder(spark: SparkSession, namespace: str) -> str:
    """Where the published tables of a namespace, created if missing, keep their files."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    return f"{spark.catalog.getDatabase(namespace).locationUri.rstrip('/')}/published"


def build_reports(spark: SparkSession, export_dir: str, config: ReportConfig) -> dict[str, DataFrame]:
    """The four reports of one region and scope, as DataFrames."""
    jobs = read_jobs(spark, export_dir)
    storage = in_scope(read_table_storage(spark, export_dir), config, "project_id")
    options = read_dataset_options(spark, export_dir)
    if config.scope == "ORGANIZATION":
        options = organization_dataset_options(
            in_region(options, config), in_region(read_table_storage(spark, export_dir), config), config
        )
    else:
        options = in_scope(options, config, "catalog_name")
    recommendations = in_scope(read_recommendations(spark, export_dir), config, "project_id")
    return {
        "quota": quota_report(jobs, config),
        "jobs": jobs_report(jobs, config),
        "recommendations": recommendations_report(recommendations),
        "storage": storage_report(storage, options, jobs, config),
    }


def install_reports(spark: SparkSession, export_dir: str, namespace: str,
                    config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish the four reports and return (report_name, row_count) per table."""
    prepare(spark)
    published = [
        (report_table_name(report, config), publish_report(df, namespace, report_table_name(report, config)))
        for report, df in build_reports(spark, export_dir, config).items()
    ]
    return spark.createDataFrame(published, "report_name string, row_count bigint")


def run_install_reports(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish the organization-scope reports of the configured region."""
    return install_reports(spark, export_dir, "ledgerlens_reports", replace(config, scope="ORGANIZATION"))


def publish_project_dashboards(spark: SparkSession, export_dir: str, namespace: str,
                               config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish the dashboard summaries of every project and return (project_id, summary_name, row_count).

    Each summary is one view of ``namespace``, partitioned by project, so a
    project's rows are read alone by filtering on ``dashboard_project``.  A
    rerun replaces all of it, also rows of projects that are gone.
    """
    prepare(spark)
    config = replace(config, scope="ORGANIZATION")
    storage, options = (in_region(read(spark, export_dir), config) for read in (read_table_storage, read_dataset_options))
    projects = checkpointed(organization_projects(storage, config))
    folder, counts = _namespace_folder(spark, namespace), None
    summaries = project_summaries(projects, read_jobs(spark, export_dir), storage, options, config)
    for name, rows in summaries.items():
        # One project's rows lie together, in one file unless they are many.
        published = publish_partitioned(rows.repartition(PROJECT), f"{namespace}.{name}", PROJECT, f"{folder}/{name}/{uuid.uuid4().hex}")
        found = published.groupBy(F.col(PROJECT).alias("project_id"), F.lit(name).alias("summary_name")).agg(F.count(F.lit(1)).alias("row_count"))
        counts = found if counts is None else counts.unionByName(found)
    expected = projects.withColumn("summary_name", F.explode(F.array(*[F.lit(name) for name in summaries])))
    return expected.join(counts, ["project_id", "summary_name"], "left").select(
        "project_id", "summary_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def run_project_dashboards(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish the dashboard summaries of every project of the configured region."""
    return publish_project_dashboards(spark, export_dir, "ledgerlens_dashboards", config)


def append_run_counts(df: DataFrame, namespace: str, name: str) -> DataFrame:
    """Append one run's rows to table ``name`` and return them as stored.

    The table gains ``run_id`` and ``run_at``, which tell its runs apart.
    """
    spark = df.sparkSession
    folder, run_id = f"{_namespace_folder(spark, namespace)}/{name}", uuid.uuid4().hex
    df.withColumns({"run_id": F.lit(run_id), "run_at": F.current_timestamp()}).write.mode("append").parquet(folder)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{name} USING parquet LOCATION '{folder}'")
    spark.sql(f"REFRESH TABLE {namespace}.{name}")
    return spark.table(f"{namespace}.{name}").where(F.col("run_id") == run_id).select(*df.columns)


def run_publish_job_log_quality(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Count the problems of an export folder's job log and append the counts to their table."""
    prepare(spark)
    counts = job_log_quality_report(read_jobs(spark, export_dir), config)
    return append_run_counts(counts, "ledgerlens_reports", "job_log_quality")
