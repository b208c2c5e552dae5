"""The four reports as permanent catalog views over the stored metadata tables.

A view holds SQL text, not rows: whoever reads it computes the report from
the rows that the tables have then, new projects included, so nothing is
installed again when metadata arrives.  The statements give the same columns
and rows as the DataFrame reports of :mod:`ledgerlens.plans`, for one region
and one scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.functions import GIB, TIB
from ledgerlens.operators.jobs import METADATA_QUERY_PATTERN
from ledgerlens.plans.recommendations import OVERVIEW_SQL
from ledgerlens.session import prepare
from ledgerlens.sources.publish import report_table_name
from ledgerlens.sources.tables import METADATA_TABLES


def _text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _round2(x: str) -> str:
    return f"(signum({x}) * floor(abs({x}) * 100D + 0.5D) / 100D + 0D)"


def _scope(config: ReportConfig, project_column: str = "project_id") -> str:
    """Condition for rows of the region and, in project scope, of the project."""
    condition = f"region = {_text(config.region)}"
    return condition + (f" AND {project_column} = {_text(config.project)}" if config.scope == "PROJECT" else "")


def _jobs_in_scope(jobs: str, config: ReportConfig) -> str:
    return f"SELECT * FROM {jobs} WHERE {_scope(config)} AND creation_time > TIMESTAMP '{config.history_floor} UTC'"


def jobs_view(jobs: str, config: ReportConfig) -> str:
    """SQL of the per-job report."""
    link = f"{config.link_base}?project="
    return f"""
WITH kept AS (SELECT *, sha2(query, 256) AS text_key FROM ({_jobs_in_scope(jobs, config)})),
recurrence AS (SELECT text_key, count(DISTINCT job_id) AS recurrence_count FROM kept GROUP BY text_key)
SELECT project_id, user_email, split_part(user_email, '@', 1) AS user_name, job_id,
  destination_table.dataset_id AS destination_table_dataset_id, destination_table.table_id AS destination_table_id,
  creation_time, to_date(creation_time) AS creation_date, job_type, statement_type, priority, query, state, cache_hit,
  error_result.reason AS error_reason, error_result IS NOT NULL AS error, total_bytes_processed, total_bytes_billed,
  total_bytes_processed / {GIB}D AS gb_processed, total_bytes_billed / {GIB}D AS gb_billed,
  total_bytes_billed / {TIB}D * {config.query_price_per_tib}D AS est_cost_usd,
  coalesce(array_join(transform(array_sort(filter(labels, p -> p.key IS NOT NULL AND p.value IS NOT NULL)),
    p -> concat(p.key, '=', p.value)), ', '), '') AS parsed_labels,
  timestampdiff(SECOND, start_time, end_time) AS duration_seconds, recurrence_count,
  concat({_text(link)}, project_id, {_text(f"&j=bq:{config.region.upper()}:")}, job_id, '&page=jobresults') AS job_link,
  query_info.query_hashes.normalized_literals AS query_hash
FROM kept LEFT JOIN recurrence ON kept.text_key <=> recurrence.text_key"""


def quota_view(jobs: str, config: ReportConfig) -> str:
    """SQL of the daily quota report."""
    limits = {"LOAD": config.load_jobs_per_project_per_day, "COPY": config.copy_jobs_per_project_per_day,
              config.export_job_type: config.export_jobs_per_project_per_day}
    cases = " ".join(f"WHEN {_text(t)} THEN {limit}" for t, limit in limits.items())
    types = ", ".join(_text(t) for t in limits)
    percent = "((20000 * job_count + quota_limit) DIV (2 * quota_limit)) / 100D"
    return f"""
WITH kept AS (SELECT *, to_date(creation_time) AS creation_date FROM ({_jobs_in_scope(jobs, config)}) WHERE job_type IN ({types})),
counted AS (
  SELECT creation_date, destination_table.project_id AS project_id, destination_table.dataset_id AS dataset_id,
    destination_table.table_id AS table_id, 'table' AS quota_scope, job_type, count(job_id) AS job_count,
    {config.load_jobs_per_table_per_day} AS quota_limit
  FROM kept WHERE job_type = 'LOAD'
  GROUP BY creation_date, destination_table.project_id, destination_table.dataset_id, destination_table.table_id, job_type
  UNION ALL
  SELECT creation_date, project_id, CAST(NULL AS STRING), CAST(NULL AS STRING), 'project', job_type, count(job_id),
    CASE job_type {cases} END
  FROM kept GROUP BY creation_date, project_id, job_type)
SELECT creation_date, project_id, dataset_id, table_id,
  IF(quota_scope = 'table', concat(project_id, '.', dataset_id, '.', table_id), project_id) AS source_ref,
  job_count, {percent} AS quota_utilization_percent, quota_scope, job_type
FROM counted"""


def recommendations_view(recommendations: str, config: ReportConfig) -> str:
    """SQL of the list of active recommendations."""
    return f"""
SELECT project_id, description, target_resources, primary_impact.category AS primary_category,
  {OVERVIEW_SQL} AS overview, state, priority
FROM {recommendations} WHERE {_scope(config)} AND state = 'ACTIVE'"""


def storage_view(table_storage: str, dataset_options: str, jobs: str, config: ReportConfig) -> str:
    """SQL of the per-table storage report.

    In organization scope, options count for projects that own stored tables
    when the view is read.
    """
    as_of = f"TIMESTAMP '{config.as_of} UTC'" if config.as_of else "current_timestamp()"
    saving = "logical - (active + long_term)" if config.corrected_physical_saving else "logical - active + long_term"
    owners = "" if config.scope == "PROJECT" else f"""
    AND catalog_name IN (SELECT project_id FROM {table_storage}
      WHERE {_scope(config)} AND NOT startswith(project_id, {_text(config.system_project_prefix)}))"""

    def billed(kind: str) -> str:
        return f"IF(dataset_billing_model = 'PHYSICAL', {kind}_physical_bytes, {kind}_logical_bytes) / {GIB}D AS {kind}_gibs"

    link = _text(f"{config.link_base}?project=")
    return f"""
WITH reads AS (
  SELECT ref.project_id, ref.dataset_id, ref.table_id, max(creation_time) AS last_referenced_at, count(DISTINCT job_id) AS job_count
  FROM (SELECT job_id, creation_time, explode(referenced_tables) AS ref FROM ({_jobs_in_scope(jobs, config)})
    WHERE job_type = 'QUERY' AND state = 'DONE' AND error_result IS NULL AND upper(query) NOT LIKE {_text(METADATA_QUERY_PATTERN)})
  GROUP BY ref.project_id, ref.dataset_id, ref.table_id),
models AS (
  SELECT catalog_name AS project_id, schema_name AS dataset_id, max(option_value) AS pricing_model FROM {dataset_options}
  WHERE {_scope(config, "catalog_name")} AND option_name = 'storage_billing_model'{owners}
  GROUP BY catalog_name, schema_name),
priced AS (
  SELECT s.*, s.table_schema AS dataset_id, s.table_name AS table_id,
    coalesce(m.pricing_model, {_text(config.default_billing_model)}) AS dataset_billing_model,
    active_logical_bytes / {GIB}D * {config.active_logical_gib_price}D + long_term_logical_bytes / {GIB}D * {config.long_term_logical_gib_price}D AS logical,
    (active_physical_bytes / {GIB}D + fail_safe_physical_bytes / {GIB}D) * {config.active_physical_gib_price}D AS active,
    long_term_physical_bytes / {GIB}D * {config.long_term_physical_gib_price}D AS long_term
  FROM {table_storage} s LEFT JOIN models m ON s.project_id = m.project_id AND s.table_schema = m.dataset_id
  WHERE {_scope(config, "s.project_id")} AND deleted = false),
used AS (
  SELECT t.*, last_referenced_at, job_count,
    IF(dataset_billing_model = 'PHYSICAL' AND table_type = 'BASE TABLE', active + long_term, logical) AS cost, {saving} AS saving,
    timestampdiff(DAY, storage_last_modified_time, {as_of}) AS days_since_last_update,
    timestampdiff(DAY, last_referenced_at, {as_of}) AS days_since_last_referenced
  FROM priced t LEFT JOIN reads r ON t.project_id = r.project_id AND t.dataset_id = r.dataset_id AND t.table_id = r.table_id)
SELECT project_id, dataset_id, table_id, creation_time, storage_last_modified_time, table_type, total_rows, total_partitions,
  dataset_billing_model, {billed("total")}, {billed("active")}, {billed("long_term")},
  {_round2("cost")} AS est_monthly_cost_usd,
  coalesce(total_partitions > {config.partition_warning_threshold}, false) AS partition_limit_warning,
  {_round2("saving")} AS est_total_cost_diff_physical_pricing,
  concat({link}, project_id, '&ws=!1m5!1m4!4m3!1s', project_id, '!2s', dataset_id, '!3s', table_id) AS table_link,
  concat({link}, project_id, '&ws=!1m2!1s', project_id, '!2s', dataset_id) AS dataset_link,
  days_since_last_update, timestampdiff(DAY, creation_time, {as_of}) AS age_days,
  total_logical_bytes / {GIB}D >= {config.partitioning_min_logical_gib}D AND total_partitions < 1 AS partitioning_recommended,
  last_referenced_at, days_since_last_referenced, job_count,
  days_since_last_update >= {config.cleanup_warning_days} OR days_since_last_referenced >= {config.cleanup_warning_days} AS table_cleanup_warning,
  concat(project_id, '.', dataset_id, '.', table_id) AS table_ref
FROM used"""


def install_live_reports(spark: SparkSession, tables: dict[str, str], namespace: str,
                         config: ReportConfig = DEFAULT_CONFIG) -> list[str]:
    """Create or update the four report views in ``namespace`` and return their names.

    ``tables`` maps each metadata table to the catalog table that stores it.
    The namespace is created if missing.
    """
    prepare(spark)
    if missing := set(METADATA_TABLES) - set(tables):
        raise ValueError(f"no stored table given for {', '.join(sorted(missing))}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    statements = {
        "quota": quota_view(tables["jobs"], config),
        "jobs": jobs_view(tables["jobs"], config),
        "recommendations": recommendations_view(tables["recommendations"], config),
        "storage": storage_view(tables["table_storage"], tables["dataset_options"], tables["jobs"], config),
    }
    names = [f"{namespace}.{report_table_name(report, config)}" for report in statements]
    for name, statement in zip(names, statements.values()):
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {statement}")
    return names


def row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows (report_name, row_count) that the named views or tables return now."""
    counts = [(name.split(".")[-1], spark.table(name).count()) for name in names]
    return spark.createDataFrame(counts, "report_name string, row_count bigint")
