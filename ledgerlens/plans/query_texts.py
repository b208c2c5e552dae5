"""Reports that read what a query's text says."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.functions import sum_exact
from ledgerlens.functions.sql_text import filtered_columns, selects_all_columns
from ledgerlens.operators.jobs import complete_references, successful_queries, successful_user_queries, table_references
from ledgerlens.plans.job_costs import billed, billed_sum
from ledgerlens.plans.runners import over_job_log
from ledgerlens.plans.storage_report import live_tables, partitioning_recommended
from ledgerlens.session import prepare
from ledgerlens.sources.tables import in_scope, read_jobs, read_table_storage, scoped_jobs


def select_star_cost(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Jobs, bytes and cost per table that successful queries read with ``SELECT *``.

    A query that lists a table twice counts once for it.
    """
    reading = successful_queries(scoped_jobs(jobs, config)).where(selects_all_columns(F.col("query")))
    reads = table_references(
        reading.withColumn("referenced_tables", F.array_distinct("referenced_tables")), "total_bytes_billed")
    return complete_references(reads).groupBy(
        F.col("referenced_project_id").alias("project_id"),
        F.col("referenced_dataset_id").alias("dataset_id"),
        F.col("referenced_table_id").alias("table_id"),
    ).agg(
        F.count(F.lit(1)).alias("jobs"), sum_exact(billed()).cast("bigint").alias("bytes_billed"), billed_sum(config),
    )


def partition_column_advice(table_storage: DataFrame, jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Columns that queries filter large unpartitioned tables by, ranked per table by the cost of these queries.

    Only queries that read a single table count, since their text alone says
    which table a column belongs to.  Column names are in lower case.
    """
    key = ["project_id", "dataset_id", "table_id"]
    large = live_tables(table_storage).where(partitioning_recommended(config)).select(
        "project_id", F.col("table_schema").alias("dataset_id"), F.col("table_name").alias("table_id")).distinct()
    single = successful_user_queries(scoped_jobs(jobs, config)).withColumn("read", F.array_distinct("referenced_tables")).where(F.size("read") == 1)
    reads = single.select(*[F.col("read")[0][c].alias(c) for c in key], "query", "total_bytes_billed").join(large, key)
    found = reads.select(*key, "total_bytes_billed", F.explode(filtered_columns(F.col("query"))).alias("column_name"))
    by_column = found.groupBy(*key, "column_name").agg(F.count(F.lit(1)).alias("jobs"), billed_sum(config))
    best_first = Window.partitionBy(*key).orderBy(F.desc("est_cost_usd"), F.desc("jobs"), "column_name")
    return by_column.withColumn("rank", F.row_number().over(best_first).cast("bigint"))


run_select_star_cost = over_job_log(select_star_cost)


def run_partition_column_advice(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Columns to partition or cluster the large unpartitioned tables of an export folder by."""
    prepare(spark)
    storage = in_scope(read_table_storage(spark, export_dir), config, "project_id")
    return partition_column_advice(storage, read_jobs(spark, export_dir), config)
