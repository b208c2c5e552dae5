"""Loading exported metadata files into managed tables.

``ingest_job_log`` is an incremental load: a Structured Streaming file
source with an ``availableNow`` trigger picks up only files it has not seen
(its checkpoint records them), and each micro-batch appends valid rows to a
table partitioned by region and day and invalid rows, with the rule they
broke, to a quarantine table.  Every stored row carries its fingerprint, and
a batch only appends fingerprints its partitions do not hold yet, so exact
repeats are kept once and a batch replayed after a crash adds nothing.  Only
the days and regions that occur in the batch are read for that comparison.

``ingest_storage_snapshot`` replaces a whole snapshot: it writes the new
snapshot into a fresh version folder and then points the catalog view at
it in one metadata operation, so readers see the old or the new snapshot,
never a mix.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.functions import creation_date, ts_literal
from ledgerlens.operators.rows import ROW_FINGERPRINT, row_fingerprint
from ledgerlens.schemas import schema_of
from ledgerlens.session import checkpoint_root, prepare, run_folder

FAILED_RULE = "failed_rule"


def require_columns(spark: SparkSession, path: str, table: str) -> None:
    """Fail when the files at ``path`` lack a declared top-level column."""
    present = set(spark.read.parquet(path).columns)
    missing = [f.name for f in schema_of(table).fields if f.name not in present]
    if missing:
        raise ValueError(f"{path} lacks declared {table} columns: {', '.join(missing)}")


def first_failed_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition holds, else NULL."""
    return F.coalesce(*[F.when(failed, F.lit(name)) for name, failed in rules])


def job_log_rules(config: ReportConfig) -> list[tuple[str, Column]]:
    """Validity rules of a job log row, as (name, condition that breaks it)."""
    return [
        ("job_id is NULL", F.col("job_id").isNull()),
        ("project_id is NULL", F.col("project_id").isNull()),
        ("region is NULL", F.col("region").isNull()),
        ("creation_time is NULL", F.col("creation_time").isNull()),
        ("creation_time not after history floor", F.col("creation_time") <= ts_literal(config.history_floor)),
    ]


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _append_new(batch: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append rows whose fingerprint the table at ``path`` does not hold yet."""
    stored = read_if_present(batch.sparkSession, path)
    fresh = batch.dropDuplicates([ROW_FINGERPRINT])
    if stored is not None:
        for column in partition_by:  # literal values, so that only these partitions are listed and read
            stored = stored.where(F.col(column).isin([r[0] for r in batch.select(column).distinct().collect()]))
        fresh = fresh.join(stored.select(*partition_by, ROW_FINGERPRINT), [*partition_by, ROW_FINGERPRINT],
                           "left_anti")
    fresh.write.mode("append").partitionBy(*partition_by).parquet(path)


@dataclass(frozen=True)
class IngestPaths:
    """Where an incremental load keeps its table, quarantine and progress."""

    table: str
    quarantine: str
    checkpoint: str

    @staticmethod
    def under(folder: str) -> "IngestPaths":
        return IngestPaths(f"{folder}/table", f"{folder}/quarantine", f"{folder}/checkpoint")


def ingest_job_log(spark: SparkSession, incoming: str, paths: IngestPaths,
                   config: ReportConfig = DEFAULT_CONFIG) -> None:
    """Load job log files not loaded before into the partitioned job table.

    ``incoming`` is a folder or file pattern of exported job log files.
    """
    prepare(spark)
    require_columns(spark, incoming, "jobs")
    rules = job_log_rules(config)

    def load(batch: DataFrame, batch_id: int) -> None:
        # Not persisted: an export file's rows take many times its size in memory, and reading it again is cheap.
        checked = batch.withColumns({
            FAILED_RULE: first_failed_rule(rules),
            ROW_FINGERPRINT: row_fingerprint(batch),
        })
        valid = checked.where(F.col(FAILED_RULE).isNull()).drop(FAILED_RULE).withColumn(
            "creation_date", creation_date(F.col("creation_time"))
        )
        _append_new(valid, paths.table, ["region", "creation_date"])
        invalid = checked.where(F.col(FAILED_RULE).isNotNull())
        _append_new(invalid, paths.quarantine, [FAILED_RULE])

    query = (
        spark.readStream.schema(schema_of("jobs")).parquet(incoming)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_job_table(spark: SparkSession, table: str) -> DataFrame:
    """The loaded job table with the job log's columns plus ``creation_date``."""
    columns = [f.name for f in schema_of("jobs").fields] + ["creation_date"]
    return spark.read.parquet(table).select(*columns)


def run_job_log_ingest(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Load an export folder's job log files into a new job table and read it."""
    paths = IngestPaths.under(run_folder(spark, "job_log_ingest"))
    ingest_job_log(spark, f"{export_dir.rstrip('/')}/jobs*.parquet", paths, config)
    return read_job_table(spark, paths.table)


STORAGE_COUNT_COLUMNS = [
    "total_rows", "total_partitions", "total_logical_bytes", "active_logical_bytes",
    "long_term_logical_bytes", "total_physical_bytes", "active_physical_bytes",
    "long_term_physical_bytes", "fail_safe_physical_bytes",
]


def storage_rules() -> list[tuple[str, Column]]:
    """Validity rules of a storage snapshot row."""
    rules = [(f"{c} is NULL", F.col(c).isNull())
             for c in ("project_id", "table_schema", "table_name", "region", "creation_time")]
    rules += [(f"{c} is negative", F.col(c) < 0) for c in STORAGE_COUNT_COLUMNS]
    rules.append((
        "active and long-term logical bytes do not add up to the total",
        F.col("active_logical_bytes") + F.col("long_term_logical_bytes") != F.col("total_logical_bytes"),
    ))
    return rules


def publish_version(df: DataFrame, table: str, location: str) -> DataFrame:
    """Write ``df`` to a new folder and point catalog table ``table`` at it.

    The data is complete before the pointer moves, and the move is a single
    catalog update: the table has no partitions in the catalog that could
    keep an old location.  Readers of ``table`` see one whole version.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(location)
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {table}")
    return spark.table(table)


def publish_partitioned(df: DataFrame, name: str, by: str, location: str) -> DataFrame:
    """Write ``df`` to a new folder, partitioned by column ``by``, and point view ``name`` at it.

    Every version is a table of its own, complete before the view is replaced
    in one step, so readers see one whole version and only the partitions they ask for.
    """
    spark = df.sparkSession
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    version = f"{name}_{uuid.uuid4().hex}"
    df.write.partitionBy(by).option("path", location).saveAsTable(version)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {name}")  # an unpartitioned version of before; its files stay
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(f'`{c}`' for c in df.columns)} FROM {version}")
    return spark.table(name)


def append_piece(df: DataFrame, table: str, versions: str) -> None:
    """Add the rows of ``df`` to catalog table ``table``, which is created under ``versions`` if missing."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        df.select(*spark.table(table).columns).write.insertInto(table)
    else:
        publish_version(df, table, f"{versions.rstrip('/')}/{uuid.uuid4().hex}")


def ingest_storage_snapshot(spark: SparkSession, files: str, table: str, versions: str) -> DataFrame:
    """Validate a storage snapshot and replace ``table`` with it.

    Valid rows gain ``is_live`` and go to a new version folder under
    ``versions``, partitioned by region; invalid rows go, with the rule
    they broke, to that version's quarantine folder.
    """
    prepare(spark)
    require_columns(spark, files, "table_storage")
    rows = spark.read.schema(schema_of("table_storage")).parquet(files).withColumn(
        FAILED_RULE, first_failed_rule(storage_rules())
    )
    version = f"{versions.rstrip('/')}/{uuid.uuid4().hex}"
    rows.where(F.col(FAILED_RULE).isNotNull()).write.mode("errorifexists").parquet(f"{version}/quarantine")
    valid = rows.where(F.col(FAILED_RULE).isNull()).drop(FAILED_RULE).withColumn(
        "is_live", F.coalesce(F.col("deleted") == F.lit(False), F.lit(False))
    )
    return publish_partitioned(valid, table, "region", f"{version}/snapshot")


STORAGE_SNAPSHOT_COLUMNS = [
    "project_id", "table_schema", "table_name", "region", "creation_time", "deleted", "table_type",
    "total_rows", "total_partitions", "total_logical_bytes", "total_physical_bytes", "is_live",
]


def run_storage_snapshot_ingest(spark: SparkSession, export_dir: str,
                                config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Replace the managed storage snapshot with an export folder's snapshot."""
    versions = f"{checkpoint_root(spark)}/storage_snapshots"
    table = ingest_storage_snapshot(
        spark, f"{export_dir.rstrip('/')}/table_storage*.parquet", "ledgerlens.table_storage_snapshot", versions
    )
    return table.select(*STORAGE_SNAPSHOT_COLUMNS)
