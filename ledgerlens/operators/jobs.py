"""Row filters and lateral expansions of the job log.

These are the building blocks the reports share: which jobs are queries,
which ones read tables successfully, which ones wrote a table, and the
lateral expansion of ``referenced_tables`` into one row per read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.functions import cost_usd, dotted_ref

# Queries against the warehouse's own metadata views are not user reads.
# In LIKE, "_" matches any one character, as in the published report.
METADATA_QUERY_PATTERN = "%INFORMATION_SCHEMA%"


def query_jobs(jobs: DataFrame) -> DataFrame:
    """Jobs whose type is exactly ``QUERY``."""
    return jobs.where(F.col("job_type") == "QUERY")


def with_query_cost(jobs: DataFrame, config: ReportConfig, name: str = "cost_usd") -> DataFrame:
    """Adds the on-demand cost of each row; NULL billed bytes cost 0."""
    billed = F.coalesce(F.col("total_bytes_billed"), F.lit(0))
    return jobs.withColumn(name, cost_usd(billed, config.query_price_per_tib))


def successful(jobs: DataFrame) -> DataFrame:
    """Finished jobs without an error."""
    return jobs.where((F.col("state") == "DONE") & F.col("error_result").isNull())


def successful_queries(jobs: DataFrame) -> DataFrame:
    """Finished query jobs without an error."""
    return successful(query_jobs(jobs))


def successful_user_queries(jobs: DataFrame) -> DataFrame:
    """Successful queries with text, except those reading metadata views."""
    return successful_queries(jobs).where(~F.upper(F.col("query")).like(METADATA_QUERY_PATTERN))


def table_references(jobs: DataFrame, *carry: str) -> DataFrame:
    """One row per element of ``referenced_tables``, repeats kept.

    Empty or NULL arrays give no row.  Carries the listed job columns and
    adds ``referenced_project_id``, ``referenced_dataset_id`` and
    ``referenced_table_id``.
    """
    ref = F.explode("referenced_tables").alias("ref")
    return jobs.select(*carry, ref).select(
        *carry,
        F.col("ref.project_id").alias("referenced_project_id"),
        F.col("ref.dataset_id").alias("referenced_dataset_id"),
        F.col("ref.table_id").alias("referenced_table_id"),
    )


def complete_references(refs: DataFrame) -> DataFrame:
    """Reads whose three name parts are all present."""
    return refs.where(
        F.col("referenced_project_id").isNotNull()
        & F.col("referenced_dataset_id").isNotNull()
        & F.col("referenced_table_id").isNotNull()
    )


def table_writes(jobs: DataFrame) -> DataFrame:
    """Successful jobs that wrote a named table.

    Anonymous result tables live in datasets whose name starts with ``_``
    and are not writes.
    """
    return successful(jobs).where(
        F.col("destination_table").isNotNull()
        & ~F.col("destination_table.dataset_id").startswith("_")
    )


def lineage_pairs(jobs: DataFrame) -> DataFrame:
    """Data flow from each table a successful job read to the table it wrote.

    One row per (job row, referenced table) with ``source_table``,
    ``target_table`` as ``project.dataset.table``, ``job_id`` and
    ``creation_time``.  Self edges and edges with a missing name part are
    dropped.
    """
    writes = table_writes(jobs).select(
        "job_id",
        "creation_time",
        dotted_ref(
            F.col("destination_table.project_id"),
            F.col("destination_table.dataset_id"),
            F.col("destination_table.table_id"),
        ).alias("target_table"),
        F.explode("referenced_tables").alias("ref"),
    )
    pairs = writes.select(
        "job_id",
        "creation_time",
        dotted_ref(F.col("ref.project_id"), F.col("ref.dataset_id"), F.col("ref.table_id")).alias("source_table"),
        "target_table",
    )
    return pairs.where(
        F.col("source_table").isNotNull()
        & F.col("target_table").isNotNull()
        & (F.col("source_table") != F.col("target_table"))
    )
