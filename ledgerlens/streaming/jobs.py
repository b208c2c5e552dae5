"""Continuously maintained reports over a stream of job log files.

The job log arrives as files appended to a folder.  Each stream reads them
with the declared schema and keeps its progress in a checkpoint, so a
restart resumes after the last committed batch and a file is never counted
twice.

* Counting reports (daily cost, quota use, sketched active users) are
  streaming aggregations in update mode without a watermark: late rows are
  never dropped, the aggregation state lives in the checkpoint's state
  store, and every batch appends its updated groups.  The result is a view
  that shows the newest rows of each group.  A replayed batch recomputes the
  same values from the same state version, and its rows take the place of
  those of the first attempt.
* The job-state stream appends each batch's merged snapshots to the job-state
  table, whose merge is associative and idempotent.
* The session stream stores each distinct job row once and rebuilds the
  sessions of the users a batch touched, so rows arriving late join or
  split sessions exactly as if they had come in order.

A batch so writes what it changed, not the whole result.  Every
COMPACT_EVERY batches the superseded rows are folded away.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.functions import TIB, creation_date
from ledgerlens.operators.jobs import query_jobs
from ledgerlens.operators.rows import ROW_FINGERPRINT, row_fingerprint
from ledgerlens.plans.approximate import distinct_sketch
from ledgerlens.plans.job_activity import sessions_of
from ledgerlens.plans.quota_report import quota_report
from ledgerlens.schemas import schema_of
from ledgerlens.session import checkpoint_root, prepare
from ledgerlens.sources.ingest import append_piece, publish_version, read_if_present
from ledgerlens.sources.tables import scoped_jobs
from ledgerlens.sources.upsert import compact_job_state, read_job_state, upsert_job_state

COMPACT_EVERY = 50


@dataclass(frozen=True)
class StreamTarget:
    """A result table or view with the folders for its data and stream progress."""

    table: str
    versions: str
    checkpoint: str

    @staticmethod
    def fresh(spark: SparkSession, name: str) -> "StreamTarget":
        run_id = uuid.uuid4().hex
        root = f"{checkpoint_root(spark)}/streams/{name}/{run_id}"
        return StreamTarget(f"ledgerlens.{name}_{run_id}", f"{root}/versions", f"{root}/checkpoint")


def job_log_stream(spark: SparkSession, incoming: str, files_per_batch: int | None = None) -> DataFrame:
    """The job log files under ``incoming`` as a stream with the declared schema."""
    reader = spark.readStream.schema(schema_of("jobs"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(incoming)


def _updates_of(target: StreamTarget) -> str:
    return f"{target.table}_updates"


def _newest_rows(target: StreamTarget, keys: list[str], columns: list[str]) -> str:
    """SQL for the rows that the last write of each key left."""
    same = " AND ".join(f"u.{c} <=> n.{c}" for c in [*keys, "_version"])
    return f"""
        SELECT {", ".join(f"u.{c}" for c in columns)}
        FROM {_updates_of(target)} u
        JOIN (SELECT {", ".join(keys)}, max(_version) AS _version FROM {_updates_of(target)} GROUP BY ALL) n
        ON {same}"""


def upsert_rows(updates: DataFrame, batch_id: int, target: StreamTarget, keys: list[str]) -> None:
    """Replace all rows of ``target`` whose keys appear in ``updates``.

    Keys match NULL-safely.  Only ``updates`` is written, under a version that
    orders batches, and attempts at the same batch by time.
    """
    spark = updates.sparkSession
    version = F.struct(F.lit(batch_id).cast("bigint").alias("batch"), F.lit(time.time_ns()).alias("written"))
    append_piece(updates.withColumn("_version", version), _updates_of(target), target.versions)
    if not spark.catalog.tableExists(target.table):
        spark.sql(f"CREATE VIEW {target.table} AS {_newest_rows(target, keys, updates.columns)}")
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        newest = spark.sql(_newest_rows(target, keys, [*updates.columns, "_version"]))
        publish_version(newest, _updates_of(target), f"{target.versions}/{uuid.uuid4().hex}")


def _run_until_caught_up(stream: DataFrame, target: StreamTarget,
                         handle: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handle)
        .option("checkpointLocation", target.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # Batches ran in a session of their own; this one may remember older files.
    spark = stream.sparkSession
    for table in (_updates_of(target), target.table):
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)


def stream_cost_by_project_day(spark: SparkSession, incoming: str, target: StreamTarget,
                               config: ReportConfig = DEFAULT_CONFIG, files_per_batch: int | None = None) -> None:
    """Keep daily query cost per project current as job log files arrive."""
    prepare(spark)
    queries = query_jobs(scoped_jobs(job_log_stream(spark, incoming, files_per_batch), config))
    billed = F.coalesce(F.col("total_bytes_billed"), F.lit(0)).cast("decimal(38,0)")
    totals = queries.groupBy("project_id", creation_date(F.col("creation_time")).alias("creation_date")).agg(
        F.count(F.lit(1)).alias("query_count"), F.sum(billed).alias("_bytes"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "project_id", "creation_date", "query_count",
            F.col("_bytes").cast("bigint").alias("bytes_billed"),
            (F.col("_bytes").cast("double") / F.lit(TIB) * F.lit(config.query_price_per_tib)).alias("est_cost_usd"),
        )
        upsert_rows(rows, batch_id, target, ["project_id", "creation_date"])

    _run_until_caught_up(totals, target, handle, mode="update")


QUOTA_KEYS = ["creation_date", "quota_scope", "job_type", "project_id", "dataset_id", "table_id"]


def stream_quota_usage(spark: SparkSession, incoming: str, target: StreamTarget,
                       config: ReportConfig = DEFAULT_CONFIG, files_per_batch: int | None = None) -> None:
    """Keep daily quota use current as job log files arrive.

    The quota report's plan (expand each row into its quota scopes, count per
    scope and day) runs as a streaming aggregation; the percentages are
    recomputed from the updated counts.
    """
    prepare(spark)
    quotas = quota_report(job_log_stream(spark, incoming, files_per_batch), config)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_rows(batch, batch_id, target, QUOTA_KEYS)

    _run_until_caught_up(quotas, target, handle, mode="update")


def stream_approx_active_users(spark: SparkSession, incoming: str, target: StreamTarget,
                               config: ReportConfig = DEFAULT_CONFIG, files_per_batch: int | None = None) -> None:
    """Keep sketched distinct users and shapes per project and day current.

    The streaming state per project and day is a pair of mergeable
    HyperLogLog sketches and a row count, so it stays small however many
    rows a day receives.
    """
    prepare(spark)
    rows = scoped_jobs(job_log_stream(spark, incoming, files_per_batch), config)
    sketches = rows.groupBy("project_id", creation_date(F.col("creation_time")).alias("creation_date")).agg(
        F.count(F.lit(1)).alias("jobs"),
        distinct_sketch(F.col("user_email")).alias("_users"),
        distinct_sketch(F.col("query_info.query_hashes.normalized_literals")).alias("_shapes"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        estimates = batch.select(
            "project_id", "creation_date", "jobs",
            F.hll_sketch_estimate("_users").alias("users"),
            F.hll_sketch_estimate("_shapes").alias("query_shapes"),
        )
        upsert_rows(estimates, batch_id, target, ["project_id", "creation_date"])

    _run_until_caught_up(sketches, target, handle, mode="update")


def stream_job_state(spark: SparkSession, incoming: str, target: StreamTarget,
                     files_per_batch: int | None = None) -> None:
    """Keep the job-state table current, merging snapshots as they land."""
    prepare(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_job_state(batch, target.table, target.versions)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact_job_state(batch.sparkSession, target.table, target.versions)

    _run_until_caught_up(job_log_stream(spark, incoming, files_per_batch), target, handle)


SESSION_EVENT_COLUMNS = ["user_email", "creation_time", "job_type", "total_bytes_billed", "region", "project_id",
                         "job_id"]


def stream_user_sessions(spark: SparkSession, incoming: str, target: StreamTarget,
                         config: ReportConfig = DEFAULT_CONFIG, gap_minutes: int = 30,
                         files_per_batch: int | None = None) -> None:
    """Keep user sessions current; late rows re-split or join sessions.

    Each batch stores its new distinct job rows (by fingerprint) in an
    events table, then recomputes the sessions of the users it touched from
    their stored rows and replaces those users' sessions in the result.
    """
    prepare(spark)
    events_path = f"{target.versions}/events"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = scoped_jobs(batch, config).where(F.col("user_email").isNotNull())
        fresh = rows.select(*SESSION_EVENT_COLUMNS, row_fingerprint(rows).alias(ROW_FINGERPRINT)).dropDuplicates(
            [ROW_FINGERPRINT]
        )
        stored = read_if_present(spark, events_path)
        if stored is not None:
            earlier = stored.where(F.col("batch_id") != F.lit(batch_id)).select(ROW_FINGERPRINT)
            fresh = fresh.join(earlier, ROW_FINGERPRINT, "left_anti")
        batch_events = f"{events_path}/batch_id={batch_id}"
        fresh.write.mode("overwrite").parquet(batch_events)
        touched = spark.read.parquet(batch_events).select("user_email").distinct()
        events = spark.read.parquet(events_path).join(touched, "user_email", "left_semi")
        upsert_rows(sessions_of(events, config, gap_minutes), batch_id, target, ["user_email"])

    _run_until_caught_up(job_log_stream(spark, incoming, files_per_batch), target, handle)


def _incoming(export_dir: str) -> str:
    return f"{export_dir.rstrip('/')}/jobs*.parquet"


def run_stream_cost_by_project_day(spark: SparkSession, export_dir: str,
                                   config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streams an export folder's job log into a daily cost table and reads it."""
    target = StreamTarget.fresh(spark, "stream_cost_by_project_day")
    stream_cost_by_project_day(spark, _incoming(export_dir), target, config)
    return spark.table(target.table)


def run_stream_quota_usage(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streams an export folder's job log into a quota table and reads it."""
    target = StreamTarget.fresh(spark, "stream_quota_usage")
    stream_quota_usage(spark, _incoming(export_dir), target, config)
    return spark.table(target.table)


def run_stream_approx_active_users(spark: SparkSession, export_dir: str,
                                   config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streams an export folder's job log into sketched daily active users."""
    target = StreamTarget.fresh(spark, "stream_approx_active_users")
    stream_approx_active_users(spark, _incoming(export_dir), target, config)
    return spark.table(target.table)


def run_stream_job_state(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streams an export folder's job log into a job-state table and reads it."""
    target = StreamTarget.fresh(spark, "stream_job_state")
    stream_job_state(spark, _incoming(export_dir), target)
    return read_job_state(spark, target.table)


def run_stream_user_sessions(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streams an export folder's job log into a user session table and reads it."""
    target = StreamTarget.fresh(spark, "stream_user_sessions")
    stream_user_sessions(spark, _incoming(export_dir), target, config)
    return spark.table(target.table)
