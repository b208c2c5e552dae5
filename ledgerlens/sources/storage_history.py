"""Storage snapshots merged into one history with validity periods.

A table's size is stored once for as long as it stays the same, so years of
snapshots take little more room than one, and the storage of any past date
is a filter (:func:`storage_at`).

All rows lie in one stored table, partitioned by the merge that wrote them
and by whether they were still valid then.  A merge reads the open rows of
the merge before, writes the new open rows and those it closed, and then
replaces the view that readers use.  That one step makes the merge count: what
a failed merge left behind is never read, and closed rows are never rewritten.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import ts_literal

HISTORY_KEY = ["project_id", "dataset_id", "table_id", "creation_time"]
COLUMNS = [*HISTORY_KEY, "valid_from", "valid_to", "logical_bytes"]
STORED_DDL = ("project_id STRING, dataset_id STRING, table_id STRING, creation_time TIMESTAMP, valid_from TIMESTAMP, "
              "valid_to TIMESTAMP, logical_bytes BIGINT, merge_id STRING, is_open BOOLEAN")
MERGES = "storage_history.merges"  # view property: the merges that count, as JSON pairs of time and id


def _merges(spark: SparkSession, history: str) -> list[list[str]]:
    """(snapshot time, merge id) of every merge in the history, oldest first."""
    if not spark.catalog.tableExists(history):
        return []
    return json.loads({r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {history}").collect()}[MERGES])


def snapshot_sizes(table_storage: DataFrame) -> DataFrame:
    """Key and logical size of every table in a snapshot that is not deleted."""
    there = table_storage.where(~F.coalesce("deleted", F.lit(False)))
    return there.groupBy("project_id", F.col("table_schema").alias("dataset_id"), F.col("table_name").alias("table_id"), "creation_time").agg(
        F.max("total_logical_bytes").alias("logical_bytes"))


def merge_snapshot(table_storage: DataFrame, taken_at: str, history: str) -> DataFrame:
    """Merge the storage snapshot taken at ``taken_at`` (UTC text) into ``history`` and return it.

    Snapshots are merged in time order; an older one raises an error.  The
    latest one may be merged again, for instance after a correction: it takes
    the place of its first merge, so an equal snapshot changes nothing.
    """
    spark = table_storage.sparkSession
    if "." in history:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {history.split('.')[0]}")
    stored = f"{history}_rows"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {stored} ({STORED_DDL}) USING parquet PARTITIONED BY (merge_id, is_open)")
    merges = _merges(spark, history)
    at = spark.sql(f"SELECT CAST(TIMESTAMP '{taken_at}' AS STRING)").first()[0]
    if merges and merges[-1][0] == at:
        merges.pop()
    if merges and merges[-1][0] > at:
        raise ValueError(f"{history} already holds the later snapshot of {merges[-1][0]}")

    before = spark.table(stored).where(F.col("is_open") & (F.col("merge_id") == (merges[-1][1] if merges else "")))
    before = before.select(*HISTORY_KEY, "valid_from", F.col("logical_bytes").alias("old_bytes"))
    both = before.join(snapshot_sizes(table_storage).withColumn("present", F.lit(True)), HISTORY_KEY, "full")
    same = F.col("valid_from").isNotNull() & F.col("present").isNotNull() & F.col("old_bytes").eqNullSafe(F.col("logical_bytes"))
    now = ts_literal(at)

    def period(where: F.Column, start: F.Column, end: F.Column, size: str) -> F.Column:
        return F.when(where, F.struct(start.alias("valid_from"), end.alias("valid_to"), F.col(size).alias("logical_bytes")))

    periods = F.array_compact(F.array(
        period(F.col("present").isNotNull(), F.when(same, F.col("valid_from")).otherwise(now), F.lit(None).cast("timestamp"), "logical_bytes"),
        period(F.col("valid_from").isNotNull() & ~same, F.col("valid_from"), now, "old_bytes")))
    merge_id = uuid.uuid4().hex
    both.select(*HISTORY_KEY, F.explode(periods).alias("p")).select(
        *HISTORY_KEY, "p.*", F.lit(merge_id).alias("merge_id"), F.col("p.valid_to").isNull().alias("is_open")).write.insertInto(stored)

    merges.append([at, merge_id])
    counted = ", ".join(f"'{m}'" for _, m in merges)
    spark.sql(f"CREATE OR REPLACE VIEW {history} TBLPROPERTIES ('{MERGES}' = '{json.dumps(merges)}') AS SELECT {', '.join(COLUMNS)} "
              f"FROM {stored} WHERE (is_open AND merge_id = '{merge_id}') OR (NOT is_open AND merge_id IN ({counted}))")
    return spark.table(history)


def storage_at(history: DataFrame, moment: str) -> DataFrame:
    """The tables and sizes of the snapshot that was valid at ``moment`` (UTC text)."""
    at = ts_literal(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*HISTORY_KEY, "logical_bytes")
