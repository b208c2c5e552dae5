"""Table and dataset usage from the job log: reads, writes and their balance.

Reads come from the lateral expansion of ``referenced_tables`` of
successful queries; writes from the destination table of successful jobs.
Everything is reduced to one row per table (or per table and job) before it
is joined with the storage snapshot, so joins are between table-sized
inputs; skewed "core" tables are absorbed by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.functions import TIB, creation_date, month_start, sum_exact, ts_literal, whole_days_until
from ledgerlens.operators.jobs import (
    complete_references,
    successful_queries,
    successful_user_queries,
    table_references,
    table_writes,
)
from ledgerlens.operators.rows import ROW_FINGERPRINT, row_fingerprint
from ledgerlens.plans.runners import over_job_log
from ledgerlens.plans.storage_report import live_tables, table_usage
from ledgerlens.session import prepare
from ledgerlens.sources.tables import in_scope, read_jobs, read_table_storage, scoped_jobs

TABLE_KEY = ["project_id", "dataset_id", "table_id"]


def _storage_keys(storage: DataFrame) -> DataFrame:
    return storage.withColumnsRenamed({"table_schema": "dataset_id", "table_name": "table_id"})


def job_table_references(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per table read by each successful user query, repeats kept."""
    reads = successful_user_queries(scoped_jobs(jobs, config)).withColumnRenamed("project_id", "job_project_id")
    return table_references(reads, "job_id", "job_project_id", "creation_time")


def _writes(jobs: DataFrame, config: ReportConfig) -> DataFrame:
    """Successful writes into named tables, with the destination as columns."""
    return table_writes(scoped_jobs(jobs, config)).withColumns({
        "dest_project_id": F.col("destination_table.project_id"),
        "dest_dataset_id": F.col("destination_table.dataset_id"),
        "dest_table_id": F.col("destination_table.table_id"),
    })


def table_write_activity(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Writes per destination table, day and job type, with the last write."""
    writes = _writes(jobs, config).withColumn("creation_date", creation_date(F.col("creation_time")))
    return writes.groupBy(
        F.col("dest_project_id").alias("project_id"),
        F.col("dest_dataset_id").alias("dataset_id"),
        F.col("dest_table_id").alias("table_id"),
        "creation_date",
        "job_type",
    ).agg(F.count(F.lit(1)).alias("writes"), F.max("end_time").alias("last_write_at"))


def dataset_last_activity(table_storage: DataFrame, jobs: DataFrame,
                          config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Last read of its live tables and last write, per dataset with live tables."""
    live = _storage_keys(live_tables(table_storage))
    usage = table_usage(scoped_jobs(jobs, config))
    read_tables = live.join(usage, TABLE_KEY, "left")
    per_dataset = read_tables.groupBy("project_id", "dataset_id").agg(
        F.count(F.lit(1)).alias("live_tables"), F.max("last_referenced_at").alias("last_read_at"),
    )
    last_writes = _writes(jobs, config).groupBy(
        F.col("dest_project_id").alias("project_id"), F.col("dest_dataset_id").alias("dataset_id"),
    ).agg(F.max("end_time").alias("last_write_at"))
    return per_dataset.join(last_writes, ["project_id", "dataset_id"], "left")


def cross_project_reads(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Jobs, tables and billed bytes per (job project, table project) pair.

    Bytes are summed once per distinct job row that read any table of the
    other project, however many of its tables it read.
    """
    reads = successful_queries(scoped_jobs(jobs, config))
    rows = reads.select(
        row_fingerprint(reads).alias(ROW_FINGERPRINT),
        "job_id",
        F.col("project_id").alias("job_project"),
        F.coalesce(F.col("total_bytes_billed"), F.lit(0)).alias("billed"),
        F.explode(F.array_distinct("referenced_tables")).alias("ref"),
    )
    crossing = rows.where(
        F.col("ref.project_id").isNotNull() & (F.col("ref.project_id") != F.col("job_project"))
    ).withColumn("table_project", F.col("ref.project_id"))
    counts = crossing.groupBy("job_project", "table_project").agg(
        F.count_distinct("job_id").alias("jobs"), F.count_distinct("ref").alias("tables"),
    )
    per_row = crossing.groupBy("job_project", "table_project", ROW_FINGERPRINT).agg(F.max("billed").alias("billed"))
    bytes_billed = per_row.groupBy("job_project", "table_project").agg(
        sum_exact(F.col("billed")).cast("bigint").alias("bytes_billed")
    )
    return counts.join(bytes_billed, ["job_project", "table_project"])


def dataset_readers(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct readers, read jobs and tables per dataset and month."""
    reads = successful_user_queries(scoped_jobs(jobs, config))
    refs = table_references(reads, "job_id", "user_email", "creation_time")
    return refs.groupBy(
        F.col("referenced_project_id").alias("project_id"),
        F.col("referenced_dataset_id").alias("dataset_id"),
        month_start(F.col("creation_time")).alias("month"),
    ).agg(
        F.count_distinct("user_email").alias("readers"),
        F.count_distinct("job_id").alias("read_jobs"),
        F.count_distinct("referenced_table_id").alias("tables_read"),
    )


def missing_table_reads(table_storage: DataFrame, jobs: DataFrame,
                        config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tables read by queries that have no row at all in the storage snapshot.

    ``table_storage`` should hold every region: a table stored anywhere is
    not missing.  The missing tables are found among the distinct names
    first, so only reads of those tables are shuffled, however many reads
    the tables that exist have.
    """
    reads = successful_user_queries(scoped_jobs(jobs, config))
    refs = complete_references(
        table_references(reads, "job_id", "project_id", "user_email", "creation_time")
    ).withColumnsRenamed({"project_id": "job_project_id"}).withColumnsRenamed({
        "referenced_project_id": "project_id", "referenced_dataset_id": "dataset_id",
        "referenced_table_id": "table_id",
    })
    stored = _storage_keys(table_storage).select(*TABLE_KEY).distinct()
    missing = refs.select(*TABLE_KEY).distinct().join(stored, TABLE_KEY, "left_anti")
    return refs.join(missing, TABLE_KEY, "left_semi").groupBy(*TABLE_KEY).agg(
        F.count_distinct("job_project_id", "job_id").alias("reading_jobs"),
        F.count_distinct("user_email").alias("users"),
        F.max("creation_time").alias("last_read"),
    )


def table_read_write_balance(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reads and writes per table, with the kind: write_only, read_only or both."""
    writes = _writes(jobs, config).where(
        F.col("dest_project_id").isNotNull() & F.col("dest_table_id").isNotNull()
    ).groupBy(
        F.col("dest_project_id").alias("project_id"),
        F.col("dest_dataset_id").alias("dataset_id"),
        F.col("dest_table_id").alias("table_id"),
    ).agg(F.count(F.lit(1)).alias("writes"), F.max("creation_time").alias("last_write"))
    reads = table_usage(scoped_jobs(jobs, config)).select(
        *TABLE_KEY, F.col("job_count").alias("reads"), F.col("last_referenced_at").alias("last_read"),
    )
    both = writes.join(reads, TABLE_KEY, "full")
    kind = (
        F.when(F.col("writes").isNotNull() & F.col("reads").isNotNull(), "both")
        .when(F.col("writes").isNotNull(), "write_only")
        .otherwise("read_only")
    )
    return both.select(
        *TABLE_KEY,
        F.coalesce(F.col("writes"), F.lit(0)).cast("bigint").alias("writes"),
        F.coalesce(F.col("reads"), F.lit(0)).cast("bigint").alias("reads"),
        "last_write",
        "last_read",
        kind.alias("kind"),
    )


def unread_tables(table_storage: DataFrame, jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Live tables that no successful user query read in the job log."""
    live = _storage_keys(live_tables(table_storage))
    read = table_usage(scoped_jobs(jobs, config)).select(*TABLE_KEY)
    return live.join(read, TABLE_KEY, "left_anti").select(
        *TABLE_KEY, "table_type", "total_logical_bytes", "storage_last_modified_time",
    )


def cleanup_warnings_by_scope(table_storage: DataFrame, jobs: DataFrame,
                              config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cleanup warning of every live table as its own project and as the organization sees it.

    A project sees only reads by its own jobs.  Both views come from one scan
    of the job log, reduced to one row per table and job.
    """
    reads = job_table_references(jobs, config).groupBy(
        *[F.col(f"referenced_{c}").alias(c) for c in TABLE_KEY], "job_project_id", "job_id",
    ).agg(F.max("creation_time").alias("read_at"))
    own = F.col("job_project_id") == F.col("project_id")
    usage = reads.groupBy(*TABLE_KEY).agg(
        F.count_if(own).alias("own_read_jobs"), F.count_if(~own).alias("other_read_jobs"),
        F.max(F.when(own, F.col("read_at"))).alias("own_last_read"), F.max(F.when(~own, F.col("read_at"))).alias("other_last_read"),
    )
    as_of = ts_literal(config.as_of)

    def old(time: F.Column) -> F.Column:
        return whole_days_until(time, as_of) >= F.lit(config.cleanup_warning_days)

    unmodified = old(F.col("storage_last_modified_time"))
    return _storage_keys(live_tables(table_storage)).join(usage, TABLE_KEY, "left").select(
        *TABLE_KEY, "creation_time",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("own_read_jobs", "other_read_jobs")],
        "own_last_read", "other_last_read",
        (unmodified | old(F.col("own_last_read"))).alias("project_warning"),
        (unmodified | old(F.greatest("own_last_read", "other_last_read"))).alias("organization_warning"),
    )


def partitioning_impact(table_storage: DataFrame, jobs: DataFrame,
                        config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Query bytes and cost spent reading tables that should be partitioned."""
    candidates = _storage_keys(live_tables(table_storage)).where(
        (F.col("total_logical_bytes") >= F.lit(int(config.partitioning_min_logical_gib * 2**30)))
        & (F.col("total_partitions") < 1)
    ).select(*TABLE_KEY)
    reads = successful_queries(scoped_jobs(jobs, config))
    refs = reads.select(
        row_fingerprint(reads).alias(ROW_FINGERPRINT),
        "job_id",
        F.coalesce(F.col("total_bytes_billed"), F.lit(0)).alias("billed"),
        F.explode(F.array_distinct("referenced_tables")).alias("ref"),
    ).select(
        ROW_FINGERPRINT, "job_id", "billed",
        F.col("ref.project_id").alias("project_id"),
        F.col("ref.dataset_id").alias("dataset_id"),
        F.col("ref.table_id").alias("table_id"),
    )
    on_candidates = refs.join(candidates.distinct(), TABLE_KEY, "left_semi")
    per_row = on_candidates.groupBy(*TABLE_KEY, ROW_FINGERPRINT).agg(
        F.max("billed").alias("billed"), F.max("job_id").alias("job_id"),
    )
    per_table = per_row.groupBy(*TABLE_KEY).agg(
        F.count_distinct("job_id").alias("read_jobs"), sum_exact(F.col("billed")).alias("_bytes"),
    )
    joined = candidates.join(per_table, TABLE_KEY, "left")
    total = F.coalesce(F.col("_bytes"), F.lit(0))
    return joined.select(
        *TABLE_KEY,
        F.coalesce(F.col("read_jobs"), F.lit(0)).cast("bigint").alias("read_jobs"),
        total.cast("bigint").alias("bytes_billed"),
        (total.cast("double") / F.lit(TIB) * F.lit(config.query_price_per_tib)).alias("est_cost_usd"),
    )


def _with_storage(plan, all_regions: bool = False):
    def run(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
        prepare(spark)
        storage = read_table_storage(spark, export_dir)
        if not all_regions:
            storage = in_scope(storage, config, "project_id")
        return plan(storage, read_jobs(spark, export_dir), config)

    run.__name__ = f"run_{plan.__name__}"
    run.__qualname__ = run.__name__
    run.__doc__ = "Reads the storage snapshot and job log of an export folder, then: " + plan.__doc__.splitlines()[0]
    return run


run_job_table_references = over_job_log(job_table_references)
run_table_write_activity = over_job_log(table_write_activity)
run_dataset_last_activity = _with_storage(dataset_last_activity)
run_cross_project_reads = over_job_log(cross_project_reads)
run_dataset_readers = over_job_log(dataset_readers)
run_missing_table_reads = _with_storage(missing_table_reads, all_regions=True)
run_table_read_write_balance = over_job_log(table_read_write_balance)
run_unread_tables = _with_storage(unread_tables)
run_partitioning_impact = _with_storage(partitioning_impact)
run_cleanup_warnings_by_scope = _with_storage(cleanup_warnings_by_scope)
