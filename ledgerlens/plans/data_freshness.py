"""Which stored tables may hold outdated data.

``failed_write_impact`` follows failed writes down the lineage of tables;
``overdue_table_updates`` judges each table by its own rhythm of writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.functions import dotted_ref, ts_literal
from ledgerlens.operators.graph import nearest_sources
from ledgerlens.operators.jobs import table_writes
from ledgerlens.operators.quantiles import lower_median
from ledgerlens.plans.lineage import lineage_graph
from ledgerlens.plans.runners import over_job_log
from ledgerlens.plans.storage_report import live_tables
from ledgerlens.saved_tables import only_result, saved
from ledgerlens.session import checkpointed, fine_shuffles, prepare
from ledgerlens.sources.tables import in_scope, read_jobs, read_table_storage, scoped_jobs

TABLE_KEY = ["project_id", "dataset_id", "table_id"]
HOUR_MICROS = 3.6e9
# Shuffled bytes of write times per task; they take many times that in memory.
WRITE_TIMES_PER_TASK = "8m"


def broken_tables(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """(``table``, ``failed_at``) of tables whose latest write failed.

    Of several writes at the latest time, one that succeeded is enough.
    """
    target = F.col("destination_table")
    finished = scoped_jobs(jobs, config).where((F.col("state") == "DONE") & ~target["dataset_id"].startswith("_")).select(
        dotted_ref(*[target[c] for c in TABLE_KEY]).alias("table"),
        F.struct("creation_time", F.col("error_result").isNull().alias("succeeded")).alias("write"))
    return finished.where(F.col("table").isNotNull()).groupBy("table").agg(F.max("write").alias("latest")).where(
        "not latest.succeeded").select("table", F.col("latest.creation_time").alias("failed_at"))


def failed_write_impact(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tables whose latest write failed and all tables built from them, with the nearest failure."""
    broken = checkpointed(broken_tables(jobs, config))
    reached = nearest_sources(lineage_graph(jobs, config), broken.select(F.col("table").alias("node")))
    failures = broken.withColumnRenamed("table", "nearest_broken")
    return reached.withColumnRenamed("source", "nearest_broken").join(failures, "nearest_broken").select(
        F.col("node").alias("table"), (F.col("hops") == 0).alias("broken"), "hops", "nearest_broken", "failed_at")


def overdue_table_updates(table_storage: DataFrame, jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG,
                          least_writes: int = 5, factor: float = 3.0) -> DataFrame:
    """Live tables last written longer ago than ``factor`` times their usual gap between writes.

    The usual gap is the lower median.  Tables with fewer than
    ``least_writes`` distinct write times have no rhythm yet.

    Write times are put in order within a day first; days are then joined by
    their first and last time, so a busy table is sorted day by day.

    All steps group by table.  In one plan they would share their tasks, each
    with its own sort in memory, so their results are saved one by one.
    """
    with fine_shuffles(jobs.sparkSession, WRITE_TIMES_PER_TASK):
        return _overdue_table_updates(table_storage, jobs, config, least_writes, factor)


@only_result
def _overdue_table_updates(table_storage: DataFrame, jobs: DataFrame, config: ReportConfig,
                           least_writes: int, factor: float) -> DataFrame:
    as_of = ts_literal(config.as_of)
    live = live_tables(table_storage).select("project_id", F.col("table_schema").alias("dataset_id"), F.col("table_name").alias("table_id"))
    times = saved(table_writes(scoped_jobs(jobs, config)).where(F.col("end_time") <= as_of).select(
        *[F.col(f"destination_table.{c}").alias(c) for c in TABLE_KEY], F.unix_micros("end_time").alias("at"), F.to_date("end_time").alias("day"),
    ).distinct().join(live.distinct(), TABLE_KEY, "left_semi"))
    in_day = Window.partitionBy(*TABLE_KEY, "day").orderBy("at")
    times = saved(times.withColumn("gap", F.col("at") - F.lag("at").over(in_day)))
    days = times.groupBy(*TABLE_KEY, "day").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
    days = saved(days.withColumn("gap", F.col("first") - F.lag("last").over(Window.partitionBy(*TABLE_KEY).orderBy("day"))))
    gaps = times.select(*TABLE_KEY, "gap").union(days.select(*TABLE_KEY, "gap")).where(F.col("gap").isNotNull())
    tables = days.groupBy(*TABLE_KEY).agg(F.sum("n").alias("write_times"), F.max("last").alias("last")).where(
        F.col("write_times") >= least_writes)
    open_for = F.unix_micros(as_of) - F.col("last")
    return tables.join(lower_median(gaps, TABLE_KEY, "gap"), TABLE_KEY).where(open_for > F.lit(factor) * F.col("gap")).select(
        *TABLE_KEY, "write_times", F.timestamp_micros("last").alias("last_write_at"),
        (F.col("gap") / HOUR_MICROS).alias("usual_gap_hours"), (open_for / HOUR_MICROS).alias("open_hours"))


run_failed_write_impact = over_job_log(failed_write_impact)


def run_overdue_table_updates(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Live tables of one region whose next update is overdue."""
    prepare(spark)
    storage = in_scope(read_table_storage(spark, export_dir), config, "project_id")
    return overdue_table_updates(storage, read_jobs(spark, export_dir), config)
