"""Per-job report: who ran what, for how long, at what cost, how often.

One output row per job row in scope (repeated export rows stay repeated),
enriched with the user name, creation day, error flag, GiB and on-demand
cost, sorted ``key=value`` labels, run time, a console link and how many
distinct jobs ran exactly the same text.

Plan shape: the recurrence count is an aggregate on the SHA-256 of the query
text over a narrow scan, joined back with a NULL-safe equi-join, so long texts
are no shuffle keys and jobs without text form one group.  Hot texts (scheduled queries, the NULL group) get their
counts by a broadcast join, so their jobs spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.functions import cost_usd, creation_date, gib, parsed_labels, seconds_between
from ledgerlens.session import prepare
from ledgerlens.sources.tables import read_jobs, scoped_jobs

JOBS_REPORT_COLUMNS = [
    "project_id", "user_email", "user_name", "job_id", "destination_table_dataset_id",
    "destination_table_id", "creation_time", "creation_date", "job_type", "statement_type",
    "priority", "query", "state", "cache_hit", "error_reason", "error", "total_bytes_processed",
    "total_bytes_billed", "gb_processed", "gb_billed", "est_cost_usd", "parsed_labels",
    "duration_seconds", "recurrence_count", "job_link", "query_hash",
]

# A text that more job rows than this share is hot; there is at most one such text per as many rows.
HOT_TEXT_ROWS = 10_000


def text_key() -> F.Column:
    """SHA-256 of a job's query text, which stands for the long text in shuffles; NULL for NULL."""
    return F.sha2(F.col("query"), 256)


def query_recurrence_counts(jobs: DataFrame) -> DataFrame:
    """Distinct job ids and rows (``n_rows``) per ``text_key`` (SHA-256 of the query text); NULL texts form one group."""
    return jobs.groupBy(text_key().alias("text_key")).agg(
        F.count_distinct("job_id").alias("recurrence_count"), F.count(F.lit(1)).alias("n_rows"))


def with_recurrence(jobs: DataFrame, hot_rows: int = HOT_TEXT_ROWS) -> DataFrame:
    """Adds ``recurrence_count``, the number of distinct jobs with the row's query text."""
    counts = query_recurrence_counts(jobs)
    hot = counts.where((F.col("n_rows") > hot_rows) | F.col("text_key").isNull()).select(
        F.col("text_key").alias("_hot_key"), F.col("recurrence_count").alias("_hot_count"))
    others = counts.where((F.col("n_rows") <= hot_rows) & F.col("text_key").isNotNull()).select(
        F.col("text_key").alias("_other_key"), F.col("recurrence_count").alias("_other_count"))
    keyed = jobs.withColumn("_key", text_key())
    keyed = keyed.join(F.broadcast(hot), F.col("_key").eqNullSafe(F.col("_hot_key")), "left")
    # Rows that have their count match nothing here; their keys only spread them.
    spread = F.when(F.col("_hot_count").isNull(), F.col("_key")).otherwise(F.xxhash64("job_id", "creation_time").cast("string"))
    return keyed.withColumn("_key", spread).join(others, F.col("_key") == F.col("_other_key"), "left").withColumn(
        "recurrence_count", F.coalesce("_hot_count", "_other_count")).drop(
        "_key", "_hot_key", "_hot_count", "_other_key", "_other_count")


def job_link(config: ReportConfig) -> F.Column:
    """Console link of a job; NULL when the project or job id is NULL."""
    return F.concat(
        F.lit(config.link_base), F.lit("?project="), F.col("project_id"),
        F.lit(f"&j=bq:{config.region.upper()}:"), F.col("job_id"), F.lit("&page=jobresults"),
    )


def jobs_report(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The per-job report over a job log DataFrame."""
    kept = scoped_jobs(jobs, config)
    return with_recurrence(kept).select(
        "project_id",
        "user_email",
        F.split_part(F.col("user_email"), F.lit("@"), F.lit(1)).alias("user_name"),
        "job_id",
        F.col("destination_table.dataset_id").alias("destination_table_dataset_id"),
        F.col("destination_table.table_id").alias("destination_table_id"),
        "creation_time",
        creation_date(F.col("creation_time")).alias("creation_date"),
        "job_type",
        "statement_type",
        "priority",
        "query",
        "state",
        "cache_hit",
        F.col("error_result.reason").alias("error_reason"),
        F.col("error_result").isNotNull().alias("error"),
        "total_bytes_processed",
        "total_bytes_billed",
        gib(F.col("total_bytes_processed")).alias("gb_processed"),
        gib(F.col("total_bytes_billed")).alias("gb_billed"),
        cost_usd(F.col("total_bytes_billed"), config.query_price_per_tib).alias("est_cost_usd"),
        parsed_labels(F.col("labels")).alias("parsed_labels"),
        seconds_between(F.col("start_time"), F.col("end_time")).alias("duration_seconds"),
        F.col("recurrence_count").cast("bigint").alias("recurrence_count"),
        job_link(config).alias("job_link"),
        F.col("query_info.query_hashes.normalized_literals").alias("query_hash"),
    )


def run_jobs_report(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Read the job log of an export folder and build the per-job report."""
    prepare(spark)
    return jobs_report(read_jobs(spark, export_dir), config)
