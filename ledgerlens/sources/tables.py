"""Readers for the exported warehouse metadata.

An export folder holds one Parquet dataset per table, ``<folder>/<table>.parquet``
(a file or a folder of files, possibly partitioned by region and day).  Each
reader applies the declared schema, so Catalyst prunes nested columns and
pushes the region and time filters of a report into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.functions import ts_literal
from ledgerlens.schemas import schema_of

METADATA_TABLES = ("jobs", "table_storage", "dataset_options", "recommendations")


def table_path(export_dir: str, table: str) -> str:
    """Location of one table inside an export folder."""
    return f"{export_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, export_dir: str, table: str) -> DataFrame:
    """Read one metadata table with its declared schema."""
    return spark.read.schema(schema_of(table)).parquet(table_path(export_dir, table))


def read_jobs(spark: SparkSession, export_dir: str) -> DataFrame:
    return read_table(spark, export_dir, "jobs")


def read_job_slots(spark: SparkSession, export_dir: str) -> DataFrame:
    return read_table(spark, export_dir, "job_slots")


def read_table_storage(spark: SparkSession, export_dir: str) -> DataFrame:
    return read_table(spark, export_dir, "table_storage")


def read_dataset_options(spark: SparkSession, export_dir: str) -> DataFrame:
    return read_table(spark, export_dir, "dataset_options")


def read_recommendations(spark: SparkSession, export_dir: str) -> DataFrame:
    return read_table(spark, export_dir, "recommendations")


def in_region(df: DataFrame, config: ReportConfig) -> DataFrame:
    """Rows of the configured region (a partition filter when partitioned)."""
    return df.where(F.col("region") == F.lit(config.region))


def in_scope(df: DataFrame, config: ReportConfig, project_column: str) -> DataFrame:
    """Rows of the configured region and, in PROJECT scope, of one project."""
    df = in_region(df, config)
    if config.scope == "PROJECT":
        df = df.where(F.col(project_column) == F.lit(config.project))
    return df


def jobs_since(jobs: DataFrame, config: ReportConfig) -> DataFrame:
    """Jobs created strictly after the history floor; NULL times are dropped."""
    return jobs.where(F.col("creation_time") > ts_literal(config.history_floor))


def scoped_jobs(jobs: DataFrame, config: ReportConfig) -> DataFrame:
    """The job rows every job report starts from: scope, region and floor.

    Repeated rows stay repeated; reports that need distinct jobs say so.
    """
    return jobs_since(in_scope(jobs, config, "project_id"), config)
