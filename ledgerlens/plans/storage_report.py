"""Per-table storage report: size, monthly cost, savings, use and warnings.

One row per live table of the snapshot (deleted false).  Sizes follow the
dataset's billing model (physical bytes under ``PHYSICAL``, logical bytes
otherwise), and each table gets its monthly cost, the saving of a switch to
physical billing, its last read in the job log, its age, and three warnings:
close to the partition limit, large but unpartitioned, and unused.

Plan shape: the job log is reduced to one row per read table before it
meets the storage snapshot (partial aggregation by table and job, then by
table), so the join with the snapshot is between two table-sized inputs.
The billing-model lookup is one row per dataset; AQE broadcasts it when its
runtime size is under the broadcast threshold and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.functions import gib, round2, ts_literal, whole_days_until
from ledgerlens.operators.jobs import successful_user_queries, table_references
from ledgerlens.session import prepare
from ledgerlens.sources.tables import (
    in_scope,
    read_dataset_options,
    read_jobs,
    read_table_storage,
    scoped_jobs,
)

STORAGE_COLUMNS = [
    "project_id", "dataset_id", "table_id", "creation_time", "storage_last_modified_time",
    "table_type", "total_rows", "total_partitions", "dataset_billing_model", "total_gibs",
    "active_gibs", "long_term_gibs", "est_monthly_cost_usd", "partition_limit_warning",
    "est_total_cost_diff_physical_pricing", "table_link", "dataset_link",
    "days_since_last_update", "age_days", "partitioning_recommended", "last_referenced_at",
    "days_since_last_referenced", "job_count", "table_cleanup_warning", "table_ref",
]


def live_tables(table_storage: DataFrame) -> DataFrame:
    """Snapshot rows of tables that exist; deleted true and NULL are dropped."""
    return table_storage.where(F.col("deleted") == F.lit(False))


def dataset_billing_models(dataset_options: DataFrame) -> DataFrame:
    """One ``storage_billing_model`` value per (project_id, dataset_id)."""
    return (
        dataset_options.where(F.col("option_name") == "storage_billing_model")
        .groupBy(F.col("catalog_name").alias("project_id"), F.col("schema_name").alias("dataset_id"))
        .agg(F.max("option_value").alias("pricing_model"))
    )


def table_usage(jobs: DataFrame) -> DataFrame:
    """Last read time and distinct reading jobs per referenced table.

    Reads are successful user queries; a job listing a table twice, or a
    repeated job row, counts once.  NULL name parts form their own groups.
    """
    refs = table_references(successful_user_queries(jobs), "job_id", "creation_time")
    return refs.groupBy(
        F.col("referenced_project_id").alias("project_id"),
        F.col("referenced_dataset_id").alias("dataset_id"),
        F.col("referenced_table_id").alias("table_id"),
    ).agg(
        F.max("creation_time").alias("last_referenced_at"),
        F.count_distinct("job_id").alias("job_count"),
    )


def storage_costs(config: ReportConfig) -> dict[str, F.Column]:
    """The logical cost L, active physical cost P and long-term physical cost Q."""
    logical = (
        gib(F.col("active_logical_bytes")) * F.lit(config.active_logical_gib_price)
        + gib(F.col("long_term_logical_bytes")) * F.lit(config.long_term_logical_gib_price)
    )
    physical_active = (
        gib(F.col("active_physical_bytes")) + gib(F.col("fail_safe_physical_bytes"))
    ) * F.lit(config.active_physical_gib_price)
    physical_long_term = gib(F.col("long_term_physical_bytes")) * F.lit(config.long_term_physical_gib_price)
    return {"L": logical, "P": physical_active, "Q": physical_long_term}


def monthly_cost(config: ReportConfig) -> F.Column:
    """Monthly storage cost of a table as its dataset is billed, in whole cents."""
    cost = storage_costs(config)
    physical = (F.col("dataset_billing_model") == "PHYSICAL") & (F.col("table_type") == "BASE TABLE")
    return round2(F.when(physical, cost["P"] + cost["Q"]).otherwise(cost["L"]))


def partitioning_recommended(config: ReportConfig) -> F.Column:
    """Whether a table is large enough to partition but has no partitions."""
    large = gib(F.col("total_logical_bytes")) >= F.lit(config.partitioning_min_logical_gib)
    return large & (F.col("total_partitions") < F.lit(1))


def tables_with_billing_model(table_storage: DataFrame, dataset_options: DataFrame,
                              config: ReportConfig) -> DataFrame:
    """Live tables with their dataset's billing model (default ``LOGICAL``)."""
    models = dataset_billing_models(dataset_options)
    tables = live_tables(table_storage).withColumnsRenamed(
        {"table_schema": "dataset_id", "table_name": "table_id"}
    )
    return tables.join(models, ["project_id", "dataset_id"], "left").withColumn(
        "dataset_billing_model", F.coalesce(F.col("pricing_model"), F.lit(config.default_billing_model))
    )


def storage_report(table_storage: DataFrame, dataset_options: DataFrame, jobs: DataFrame,
                   config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The storage report over already scoped inputs.

    ``table_storage`` and ``dataset_options`` should hold one region (see
    :func:`run_storage_report`); the jobs are scoped here.
    """
    tables = tables_with_billing_model(table_storage, dataset_options, config)
    usage = table_usage(scoped_jobs(jobs, config))
    joined = tables.join(usage, ["project_id", "dataset_id", "table_id"], "left")

    physical = F.col("dataset_billing_model") == F.lit("PHYSICAL")
    cost = storage_costs(config)
    if config.corrected_physical_saving:
        saving = cost["L"] - (cost["P"] + cost["Q"])
    else:
        saving = cost["L"] - cost["P"] + cost["Q"]
    as_of = ts_literal(config.as_of)
    days_since_update = whole_days_until(F.col("storage_last_modified_time"), as_of)
    days_since_read = whole_days_until(F.col("last_referenced_at"), as_of)
    p, d, t = F.col("project_id"), F.col("dataset_id"), F.col("table_id")
    base = F.lit(config.link_base)
    return joined.select(
        "project_id",
        "dataset_id",
        "table_id",
        "creation_time",
        "storage_last_modified_time",
        "table_type",
        "total_rows",
        "total_partitions",
        "dataset_billing_model",
        F.when(physical, gib(F.col("total_physical_bytes")))
        .otherwise(gib(F.col("total_logical_bytes"))).alias("total_gibs"),
        F.when(physical, gib(F.col("active_physical_bytes")))
        .otherwise(gib(F.col("active_logical_bytes"))).alias("active_gibs"),
        F.when(physical, gib(F.col("long_term_physical_bytes")))
        .otherwise(gib(F.col("long_term_logical_bytes"))).alias("long_term_gibs"),
        monthly_cost(config).alias("est_monthly_cost_usd"),
        F.coalesce(F.col("total_partitions") > F.lit(config.partition_warning_threshold), F.lit(False))
        .alias("partition_limit_warning"),
        round2(saving).alias("est_total_cost_diff_physical_pricing"),
        F.concat(base, F.lit("?project="), p, F.lit("&ws=!1m5!1m4!4m3!1s"), p, F.lit("!2s"), d,
                 F.lit("!3s"), t).alias("table_link"),
        F.concat(base, F.lit("?project="), p, F.lit("&ws=!1m2!1s"), p, F.lit("!2s"), d).alias("dataset_link"),
        days_since_update.alias("days_since_last_update"),
        whole_days_until(F.col("creation_time"), as_of).alias("age_days"),
        partitioning_recommended(config).alias("partitioning_recommended"),
        "last_referenced_at",
        days_since_read.alias("days_since_last_referenced"),
        F.col("job_count").cast("bigint").alias("job_count"),
        (
            (days_since_update >= F.lit(config.cleanup_warning_days))
            | (days_since_read >= F.lit(config.cleanup_warning_days))
        ).alias("table_cleanup_warning"),
        F.concat(p, F.lit("."), d, F.lit("."), t).alias("table_ref"),
    )


def load_storage_inputs(spark: SparkSession, export_dir: str, config: ReportConfig):
    """Scoped storage snapshot and dataset options of one export folder."""
    storage = in_scope(read_table_storage(spark, export_dir), config, "project_id")
    options = in_scope(read_dataset_options(spark, export_dir), config, "catalog_name")
    return storage, options


def run_storage_report(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Read an export folder and build the storage report of one region."""
    prepare(spark)
    storage, options = load_storage_inputs(spark, export_dir, config)
    return storage_report(storage, options, read_jobs(spark, export_dir), config)


def run_table_usage(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Last read and distinct reading jobs per table named in the job log."""
    prepare(spark)
    usage = table_usage(scoped_jobs(read_jobs(spark, export_dir), config))
    return usage.select("project_id", "dataset_id", "table_id", "last_referenced_at",
                        F.col("job_count").cast("bigint").alias("job_count"))

