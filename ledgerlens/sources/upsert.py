"""Keyed upserts of snapshots: current job state and current recommendations.

Both keep one row per key, chosen by a total order over the snapshots
("newer wins"), so merging is associative and idempotent: applying the same
export twice, or an older export after a newer one, changes nothing.  The
choice is a ``max`` over a struct whose leading fields encode the order, a
mergeable aggregate with no per-key window.

The job-state table is far larger than one export, so an upsert only appends
the export's merged snapshots, and readers merge the pieces per job;
``compact_job_state`` folds them into one row per job from time to time.
Each job's state also keeps the fingerprints of the snapshots it has seen, so
counting distinct snapshots stays exact across repeated and overlapping exports.

Recommendations are few: their merge writes the whole merged table as a new
version and moves the catalog table to it
(see :func:`ledgerlens.sources.ingest.publish_version`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.operators.rows import ROW_FINGERPRINT, row_fingerprint
from ledgerlens.session import checkpoint_root, prepare
from ledgerlens.sources.ingest import append_piece, publish_version
from ledgerlens.sources.tables import read_jobs, read_recommendations

JOB_KEY = ["project_id", "job_id"]
JOB_STATE_COLUMNS = ["project_id", "job_id", "state", "creation_time", "end_time", "total_bytes_billed",
                     "n_snapshots"]


def job_state_rank() -> Column:
    """DONE > RUNNING > PENDING > any other state > NULL."""
    state = F.col("state")
    return (
        F.when(state == "DONE", 4).when(state == "RUNNING", 3).when(state == "PENDING", 2)
        .when(state.isNotNull(), 1).otherwise(0)
    )


def _job_choice() -> Column:
    """Struct ordered so that ``max`` picks the current snapshot of a job.

    NULL fields order lowest in a struct comparison, as the choice requires.
    """
    return F.struct(
        job_state_rank().alias("rank"), "end_time", "start_time", "total_bytes_billed", "creation_time", "state",
    )


def job_snapshots(jobs: DataFrame) -> DataFrame:
    """Per job: the current snapshot's choice struct and the snapshots seen.

    ``seen`` holds the fingerprints of the job's distinct snapshots; a job
    has a handful of snapshots, so the set is small.
    """
    rows = jobs.select(*JOB_KEY, row_fingerprint(jobs).alias(ROW_FINGERPRINT), _job_choice().alias("choice"))
    return rows.groupBy(*JOB_KEY).agg(
        F.max("choice").alias("choice"), F.collect_set(ROW_FINGERPRINT).alias("seen"),
    )


def merge_job_snapshots(pieces: DataFrame) -> DataFrame:
    """One state (choice, seen) per job from several; associative and idempotent."""
    return pieces.groupBy(*JOB_KEY).agg(
        F.max("choice").alias("choice"), F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"),
    )


def job_state_view(state: DataFrame) -> DataFrame:
    """The job-state columns of a per-job state."""
    return state.select(
        *JOB_KEY,
        F.col("choice.state").alias("state"),
        F.col("choice.creation_time").alias("creation_time"),
        F.col("choice.end_time").alias("end_time"),
        F.col("choice.total_bytes_billed").alias("total_bytes_billed"),
        F.size("seen").cast("bigint").alias("n_snapshots"),
    )


def latest_job_state(jobs: DataFrame) -> DataFrame:
    """One current row per (project_id, job_id) of a job log."""
    return job_state_view(job_snapshots(jobs))


def upsert_job_state(jobs: DataFrame, table: str, versions: str) -> None:
    """Add new job log rows to the job-state table; applying them again changes nothing."""
    append_piece(job_snapshots(jobs), table, versions)


def compact_job_state(spark: SparkSession, table: str, versions: str) -> None:
    """Rewrite the job-state table with one row per job, as a new version."""
    publish_version(merge_job_snapshots(spark.table(table)), table, f"{versions.rstrip('/')}/{uuid.uuid4().hex}")


def read_job_state(spark: SparkSession, table: str) -> DataFrame:
    """Current state per job from the job-state table."""
    return job_state_view(merge_job_snapshots(spark.table(table)))


def run_latest_job_state(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Upsert an export folder's job log into a job-state table and read it."""
    prepare(spark)
    run_id = uuid.uuid4().hex
    table = f"ledgerlens.job_state_{run_id}"
    upsert_job_state(read_jobs(spark, export_dir), table, f"{checkpoint_root(spark)}/job_state/{run_id}")
    return read_job_state(spark, table)


# Later states of a recommendation win ties on last_updated_time.
RECOMMENDATION_STATE_ORDER = ["ACTIVE", "CLAIMED", "DISMISSED", "FAILED", "SUCCEEDED"]
RECOMMENDATION_COLUMNS = ["recommendation_id", "project_id", "subtype", "state", "last_updated_time", "priority",
                          "targets"]


def _recommendation_choice() -> Column:
    rank = F.array_position(F.array(*[F.lit(s) for s in RECOMMENDATION_STATE_ORDER]), F.col("state"))
    return F.struct(
        F.col("last_updated_time"), rank.alias("state_rank"), "state", "project_id", "subtype", "priority",
        F.size("target_resources").alias("targets"),
    )


def current_recommendations(exports: DataFrame) -> DataFrame:
    """One row per recommendation_id: the latest, then most final, snapshot."""
    chosen = exports.groupBy("recommendation_id").agg(F.max(_recommendation_choice()).alias("c"))
    return chosen.select(
        "recommendation_id", "c.project_id", "c.subtype", "c.state", "c.last_updated_time", "c.priority",
        F.col("c.targets").cast("bigint").alias("targets"),
    )


def upsert_recommendations(exports: DataFrame, table: str, versions: str) -> DataFrame:
    """Merge recommendation exports into the table of current recommendations."""
    spark = exports.sparkSession
    incoming = current_recommendations(exports)
    if spark.catalog.tableExists(table):
        current = spark.table(table).select(*RECOMMENDATION_COLUMNS)
        both = current.unionByName(incoming)
        rank = F.array_position(F.array(*[F.lit(s) for s in RECOMMENDATION_STATE_ORDER]), F.col("state"))
        rest = [c for c in RECOMMENDATION_COLUMNS if c not in ("recommendation_id", "last_updated_time")]
        choice = F.struct(F.col("last_updated_time"), rank.alias("r"), *[F.col(c) for c in rest])
        merged = both.groupBy("recommendation_id").agg(F.max(choice).alias("c")).select(
            "recommendation_id", *[F.col(f"c.{c}").alias(c) for c in RECOMMENDATION_COLUMNS[1:]]
        )
    else:
        merged = incoming
    location = f"{versions.rstrip('/')}/{uuid.uuid4().hex}"
    return publish_version(merged, table, location).select(*RECOMMENDATION_COLUMNS)


def run_recommendations_upsert(spark: SparkSession, export_dir: str,
                               config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Upsert an export folder's recommendations into a new current-state table."""
    prepare(spark)
    run_id = uuid.uuid4().hex
    return upsert_recommendations(
        read_recommendations(spark, export_dir), f"ledgerlens.recommendations_{run_id}",
        f"{checkpoint_root(spark)}/recommendations/{run_id}",
    )
