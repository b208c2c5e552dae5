"""Storage summaries: billing-model savings, totals, cleanup and settings.

All inputs here are table-sized (the storage snapshot and dataset options),
not job-sized; the ones built on the storage report inherit its plan.  The
organization helpers implement organization scope: the projects that own
stored tables (system projects excluded) and their dataset options, found
afresh on every run as a semi-join rather than a frozen list.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.functions import GIB, gib
from ledgerlens.plans.storage_report import (
    load_storage_inputs,
    run_storage_report,
    storage_costs,
    tables_with_billing_model,
)
from ledgerlens.session import prepare
from ledgerlens.sources.tables import in_region, read_dataset_options, read_table_storage

TABLE_KEY = ["project_id", "dataset_id", "table_id"]


def _zero_null_bytes(df: DataFrame) -> DataFrame:
    """Byte columns with NULL read as 0, for cost totals."""
    byte_columns = [c for c in df.columns if c.endswith("_bytes")]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in byte_columns})


def _whole_costs(config: ReportConfig) -> tuple[F.Column, F.Column]:
    """Logical cost L and whole physical cost P + Q of a table, per month."""
    cost = storage_costs(config)
    return cost["L"], cost["P"] + cost["Q"]


def billing_model_savings(table_storage: DataFrame, dataset_options: DataFrame,
                          config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per dataset: base-table cost under each model and whether to switch."""
    tables = _zero_null_bytes(tables_with_billing_model(table_storage, dataset_options, config))
    logical, physical = _whole_costs(config)
    sums = tables.where(F.col("table_type") == "BASE TABLE").groupBy(
        "project_id", "dataset_id", F.col("dataset_billing_model").alias("current_model")
    ).agg(
        F.count(F.lit(1)).alias("tables"),
        F.sum(logical).alias("logical_cost_usd"),
        F.sum(physical).alias("physical_cost_usd"),
    )
    saving = F.when(
        F.col("current_model") != "PHYSICAL", F.col("logical_cost_usd") - F.col("physical_cost_usd")
    ).otherwise(F.col("physical_cost_usd") - F.col("logical_cost_usd"))
    return sums.withColumn("switch_saving_usd", saving).withColumn(
        "switch_recommended", F.col("switch_saving_usd") > 0
    )


def storage_by_project_billing(table_storage: DataFrame, dataset_options: DataFrame,
                               config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly storage cost per project as billed, all-logical and all-physical."""
    tables = _zero_null_bytes(tables_with_billing_model(table_storage, dataset_options, config))
    logical, physical = _whole_costs(config)
    base = F.col("table_type") == "BASE TABLE"
    billed = F.when((F.col("dataset_billing_model") == "PHYSICAL") & base, physical).otherwise(logical)
    return tables.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("live_tables"),
        F.sum(gib(F.col("total_logical_bytes"))).alias("logical_gib"),
        F.sum(gib(F.col("total_physical_bytes"))).alias("physical_gib"),
        F.sum(billed).alias("billed_cost_usd"),
        F.sum(logical).alias("all_logical_usd"),
        F.sum(F.when(base, physical).otherwise(logical)).alias("all_physical_usd"),
    )


def largest_tables(table_storage: DataFrame, dataset_options: DataFrame,
                   config: ReportConfig = DEFAULT_CONFIG, k: int = 50) -> DataFrame:
    """The ``k`` largest live tables by billed size; a top-k report.

    ``orderBy().limit()`` plans a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, so no task sees all tables.
    """
    tables = tables_with_billing_model(table_storage, dataset_options, config)
    size = F.when(F.col("dataset_billing_model") == "PHYSICAL", F.col("total_physical_bytes")).otherwise(
        F.col("total_logical_bytes")
    )
    sized = tables.select(*TABLE_KEY, F.col("dataset_billing_model").alias("billed_model"),
                          size.alias("_bytes")).where(F.col("_bytes").isNotNull())
    order = [F.col("_bytes").desc(), *[F.col(c).asc() for c in TABLE_KEY]]
    top = sized.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("rank", *TABLE_KEY, "billed_model",
                         (F.col("_bytes") / F.lit(GIB)).alias("billed_gib"))


def stale_tables(storage_rows: DataFrame) -> DataFrame:
    """Storage report rows flagged for cleanup."""
    return storage_rows.where(F.col("table_cleanup_warning")).select(
        *TABLE_KEY, "days_since_last_update", "days_since_last_referenced", "est_monthly_cost_usd",
    )


def storage_by_table_type(table_storage: DataFrame) -> DataFrame:
    """Live tables, rows and GiB per project and table type."""
    live = table_storage.where(F.col("deleted") == F.lit(False))
    return live.groupBy("project_id", "table_type").agg(
        F.count(F.lit(1)).alias("tables"),
        F.sum("total_rows").alias("total_rows"),
        F.sum(gib(F.col("total_logical_bytes"))).alias("logical_gib"),
        F.sum(gib(F.col("total_physical_bytes"))).alias("physical_gib"),
        F.count_if(F.col("total_partitions") > 0).alias("partitioned"),
    )


def storage_by_dataset(storage_rows: DataFrame) -> DataFrame:
    """Tables, rows, billed GiB and the sum of rounded monthly costs per dataset."""
    return storage_rows.groupBy("project_id", "dataset_id").agg(
        F.count(F.lit(1)).alias("table_count"),
        F.sum("total_rows").alias("total_rows"),
        F.sum("total_gibs").alias("total_gibs"),
        F.sum("est_monthly_cost_usd").alias("est_monthly_cost_usd"),
    )


def table_optimization_candidates(storage_rows: DataFrame) -> DataFrame:
    """Tables to partition, clean up, or move to physical billing.

    ``storage_rows`` must be computed with ``corrected_physical_saving`` so
    that the saving subtracts the whole physical cost.
    """
    saving = F.col("est_total_cost_diff_physical_pricing")
    physical_cheaper = (
        (F.col("dataset_billing_model") != "PHYSICAL") & (F.col("table_type") == "BASE TABLE") & (saving > 0)
    )
    flagged = storage_rows.select(
        *TABLE_KEY, "partitioning_recommended", "table_cleanup_warning",
        physical_cheaper.alias("physical_cheaper"), saving.alias("saving_usd"),
    )
    return flagged.where(
        F.coalesce(F.col("partitioning_recommended"), F.lit(False))
        | F.coalesce(F.col("table_cleanup_warning"), F.lit(False))
        | F.coalesce(F.col("physical_cheaper"), F.lit(False))
    )


def tables_near_partition_limit(table_storage: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Live tables above the partition warning threshold."""
    live = table_storage.where(F.col("deleted") == F.lit(False))
    return live.where(F.col("total_partitions") > F.lit(config.partition_warning_threshold)).select(
        "project_id", F.col("table_schema").alias("dataset_id"), F.col("table_name").alias("table_id"),
        "total_partitions",
    )


def recreated_tables(table_storage: DataFrame) -> DataFrame:
    """Tables dropped and created again under the same name."""
    per_name = table_storage.groupBy(
        "project_id", F.col("table_schema").alias("dataset_id"), F.col("table_name").alias("table_id")
    ).agg(
        F.count_distinct("creation_time").alias("incarnations"),
        F.min("creation_time").alias("first_created"),
        F.max("creation_time").alias("last_created"),
        F.coalesce(F.max(F.col("deleted") == F.lit(False)), F.lit(False)).alias("live_now"),
        F.coalesce(F.max(F.col("deleted")), F.lit(False)).alias("_dropped"),
    )
    return per_name.where(F.col("_dropped") & (F.col("incarnations") >= 2)).drop("_dropped")


def empty_datasets(dataset_options: DataFrame, table_storage: DataFrame,
                   all_table_storage: DataFrame | None = None) -> DataFrame:
    """Datasets with options but no live table, as cleanup candidates.

    ``table_storage`` is the region's snapshot; ``had_tables`` looks for a
    dropped table under the same key in ``all_table_storage`` (default: the
    same snapshot).
    """
    if all_table_storage is None:
        all_table_storage = table_storage
    datasets = dataset_options.groupBy(
        F.col("catalog_name").alias("project_id"), F.col("schema_name").alias("dataset_id")
    ).agg(
        F.count(F.lit(1)).alias("options"),
        F.array_sort(F.collect_list("option_name")).alias("option_names"),
    )
    live = table_storage.where(F.col("deleted") == F.lit(False)).select(
        "project_id", F.col("table_schema").alias("dataset_id")
    ).distinct()
    dropped = all_table_storage.where(F.col("deleted")).select(
        "project_id", F.col("table_schema").alias("dataset_id")
    ).distinct().withColumn("had_tables", F.lit(True))
    empty = datasets.join(live, ["project_id", "dataset_id"], "left_anti")
    return empty.join(dropped, ["project_id", "dataset_id"], "left").select(
        "project_id", "dataset_id", "options", "option_names",
        F.coalesce(F.col("had_tables"), F.lit(False)).alias("had_tables"),
    )


# Labels option text holds pairs written as STRUCT("key", "value").
TEAM_LABEL_PATTERN = r'STRUCT\("team",\s*"([^"]*)"\)'


def _unquote(text: F.Column) -> F.Column:
    """A quoted option literal as text: outer quotes dropped, \\" and \\n read."""
    quoted = r'(?s)^"(.*)"$'
    inner = F.when(text.rlike(quoted), F.regexp_extract(text, quoted, 1)).otherwise(text)
    return F.replace(F.replace(inner, F.lit('\\"'), F.lit('"')), F.lit("\\n"), F.lit("\n"))


def dataset_settings(dataset_options: DataFrame) -> DataFrame:
    """One row per dataset with its options parsed into typed settings."""

    def option(name: str) -> F.Column:
        return F.max(F.when(F.col("option_name") == name, F.col("option_value")))

    pivoted = dataset_options.groupBy(
        F.col("catalog_name").alias("project_id"), F.col("schema_name").alias("dataset_id")
    ).agg(
        F.max("region").alias("region"),
        option("storage_billing_model").alias("_billing"),
        option("default_table_expiration_days").alias("_expiration"),
        option("max_time_travel_hours").alias("_time_travel"),
        option("description").alias("option_text"),
        option("labels").alias("_labels"),
        option("case_insensitive").alias("_case"),
    )
    return pivoted.select(
        "project_id",
        "dataset_id",
        "region",
        F.coalesce(F.upper(F.trim(F.col("_billing"))), F.lit("LOGICAL")).alias("billing_model"),
        F.col("_expiration").try_cast("double").alias("expiration_days"),
        F.col("_time_travel").try_cast("double").try_cast("bigint").alias("time_travel_hours"),
        _unquote(F.col("option_text")).alias("description"),
        F.when(F.col("_labels").rlike(TEAM_LABEL_PATTERN),
               F.regexp_extract("_labels", TEAM_LABEL_PATTERN, 1)).alias("team"),
        F.coalesce(F.lower(F.trim(F.col("_case"))) == "true", F.lit(False)).alias("case_insensitive"),
    )


def organization_projects(table_storage: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Projects owning stored tables (deleted ones too), system projects excluded."""
    return table_storage.where(
        F.col("project_id").isNotNull() & ~F.col("project_id").startswith(config.system_project_prefix)
    ).select("project_id").distinct()


def organization_dataset_options(dataset_options: DataFrame, table_storage: DataFrame,
                                 config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Dataset options of the organization's projects, found afresh each run."""
    projects = organization_projects(table_storage, config).withColumnRenamed("project_id", "catalog_name")
    return dataset_options.join(projects, "catalog_name", "left_semi").select(
        "catalog_name", "schema_name", "option_name", "option_value", "region"
    )


def _storage_and_options(spark: SparkSession, export_dir: str, config: ReportConfig):
    prepare(spark)
    return load_storage_inputs(spark, export_dir, config)


def run_billing_model_savings(spark: SparkSession, export_dir: str,
                              config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-dataset storage cost under both billing models and the switch advice."""
    return billing_model_savings(*_storage_and_options(spark, export_dir, config), config)


def run_storage_by_project_billing(spark: SparkSession, export_dir: str,
                                   config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly storage cost per project under current, logical and physical billing."""
    return storage_by_project_billing(*_storage_and_options(spark, export_dir, config), config)


def run_largest_tables(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 50 largest live tables by billed size."""
    return largest_tables(*_storage_and_options(spark, export_dir, config), config)


def run_stale_tables(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Live tables flagged for cleanup by the storage report."""
    return stale_tables(run_storage_report(spark, export_dir, config))


def run_storage_by_table_type(spark: SparkSession, export_dir: str,
                              config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Live table counts, rows and GiB per project and table type."""
    storage, _ = _storage_and_options(spark, export_dir, config)
    return storage_by_table_type(storage)


def run_storage_by_dataset(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Storage report totals per project and dataset."""
    return storage_by_dataset(run_storage_report(spark, export_dir, config))


def run_table_optimization_candidates(spark: SparkSession, export_dir: str,
                                      config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tables to partition, clean up or move to physical billing."""
    corrected = replace(config, corrected_physical_saving=True)
    return table_optimization_candidates(run_storage_report(spark, export_dir, corrected))


def run_tables_near_partition_limit(spark: SparkSession, export_dir: str,
                                    config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Live tables above the partition warning threshold."""
    storage, _ = _storage_and_options(spark, export_dir, config)
    return tables_near_partition_limit(storage, config)


def run_recreated_tables(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tables dropped and created again under the same name."""
    storage, _ = _storage_and_options(spark, export_dir, config)
    return recreated_tables(storage)


def run_empty_datasets(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Datasets with options but no live table."""
    storage, options = _storage_and_options(spark, export_dir, config)
    return empty_datasets(options, storage, read_table_storage(spark, export_dir))


def run_dataset_settings(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed settings per dataset from the option literals."""
    prepare(spark)
    return dataset_settings(read_dataset_options(spark, export_dir))


def run_organization_projects(spark: SparkSession, export_dir: str,
                              config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Projects of the organization that own stored tables in the region."""
    prepare(spark)
    return organization_projects(in_region(read_table_storage(spark, export_dir), config), config)


def run_organization_dataset_options(spark: SparkSession, export_dir: str,
                                     config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Dataset options of the region's organization projects."""
    prepare(spark)
    return organization_dataset_options(
        in_region(read_dataset_options(spark, export_dir), config),
        in_region(read_table_storage(spark, export_dir), config),
        config,
    )
