"""Declared schemas of the exported warehouse metadata.

The job log, storage snapshot, dataset options and recommendations are read
with these schemas rather than inferred ones, so that a file missing a nested
field fails loudly instead of silently changing a report.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_KEY = "STRUCT<project_id: STRING, dataset_id: STRING, table_id: STRING>"

JOBS_DDL = (
    "job_id STRING, project_id STRING, region STRING, user_email STRING, "
    "creation_time TIMESTAMP, start_time TIMESTAMP, end_time TIMESTAMP, "
    "job_type STRING, statement_type STRING, priority STRING, query STRING, "
    "state STRING, cache_hit BOOLEAN, total_bytes_processed BIGINT, "
    "total_bytes_billed BIGINT, "
    "error_result STRUCT<reason: STRING, message: STRING>, "
    f"destination_table {TABLE_KEY}, "
    f"referenced_tables ARRAY<{TABLE_KEY}>, "
    "labels ARRAY<STRUCT<key: STRING, value: STRING>>, "
    "query_info STRUCT<query_hashes: STRUCT<normalized_literals: STRING>>"
)

TABLE_STORAGE_DDL = (
    "project_id STRING, table_schema STRING, table_name STRING, region STRING, "
    "creation_time TIMESTAMP, storage_last_modified_time TIMESTAMP, "
    "table_type STRING, deleted BOOLEAN, total_rows BIGINT, "
    "total_partitions BIGINT, total_logical_bytes BIGINT, "
    "active_logical_bytes BIGINT, long_term_logical_bytes BIGINT, "
    "total_physical_bytes BIGINT, active_physical_bytes BIGINT, "
    "long_term_physical_bytes BIGINT, fail_safe_physical_bytes BIGINT"
)

DATASET_OPTIONS_DDL = (
    "catalog_name STRING, schema_name STRING, option_name STRING, "
    "option_value STRING, region STRING"
)

RECOMMENDATIONS_DDL = (
    "recommendation_id STRING, recommender STRING, subtype STRING, "
    "project_id STRING, region STRING, description STRING, "
    "last_updated_time TIMESTAMP, target_resources ARRAY<STRING>, "
    "state STRING, "
    "primary_impact STRUCT<category: STRING, "
    "cost_projection: STRUCT<cost: DOUBLE, currency_code: STRING>>, "
    "priority STRING, additional_details STRING"
)

JOB_SLOTS_DDL = "job_id STRING, project_id STRING, total_slot_ms BIGINT"

DDL = {
    "jobs": JOBS_DDL,
    "job_slots": JOB_SLOTS_DDL,
    "table_storage": TABLE_STORAGE_DDL,
    "dataset_options": DATASET_OPTIONS_DDL,
    "recommendations": RECOMMENDATIONS_DDL,
}


def schema_of(table: str) -> StructType:
    """The declared Spark schema of one metadata table."""
    return StructType.fromDDL(DDL[table])
