"""Slots in use, the measure that capacity billing charges for.

A slot is a unit of computing power; the export says how many slot
milliseconds each finished job used over its run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.functions import month_start, sum_exact
from ledgerlens.operators.jobs import query_jobs
from ledgerlens.plans.job_costs import billed, dollars
from ledgerlens.session import prepare
from ledgerlens.sources.tables import read_job_slots, read_jobs, scoped_jobs

JOB_KEY = ["project_id", "job_id"]
HOUR_MICROS = 3_600_000_000
# Instants of an hour are swept in slices of this length, which bounds what one task sorts.
SLICE_MICROS = 10_000_000


def peak_in_use(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Largest running sum of ``delta`` over the instants ``at`` (microseconds) of each group, as ``peak``.

    Changes at one instant count together.  Each slice of time is summed up
    by its total and its highest running sum, and only those are put in
    order per group, so a busy group is swept by many tasks.
    """
    instants = changes.groupBy(*keys, F.floor(F.col("at") / SLICE_MICROS).alias("slice"), "at").agg(F.sum("delta").alias("delta"))
    along = Window.partitionBy(*keys, "slice").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = instants.withColumn("running", F.sum("delta").over(along)).groupBy(*keys, "slice").agg(
        F.sum("delta").alias("total"), F.max("running").alias("highest"))
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return slices.withColumn("start", F.coalesce(F.sum("total").over(earlier), F.lit(0))).groupBy(*keys).agg(
        F.max(F.col("start") + F.col("highest")).alias("peak"))


def slot_usage_by_project_hour(jobs: DataFrame, job_slots: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean and peak slots in use per project and UTC hour.

    A job is taken to use its slots evenly over its run, [start, end).  A
    job that the log repeats counts once, by its latest end.
    """
    runs = scoped_jobs(jobs, config).where((F.col("state") == "DONE") & (F.col("start_time") < F.col("end_time"))).groupBy(
        *JOB_KEY).agg(F.max(F.struct(F.unix_micros("end_time").alias("ends"), F.unix_micros("start_time").alias("starts"))).alias("run"))
    hour = F.col("hour")
    segments = runs.join(job_slots.where("total_slot_ms > 0"), JOB_KEY).select(
        "project_id", "run.*",
        (F.col("total_slot_ms") * F.lit(1000.0) / (F.col("run.ends") - F.col("run.starts"))).alias("slots"),
        F.explode(F.sequence(F.floor(F.col("run.starts") / HOUR_MICROS), F.floor((F.col("run.ends") - 1) / HOUR_MICROS))).alias("hour"),
    ).select(
        "project_id", "hour", "slots", F.greatest("starts", hour * HOUR_MICROS).alias("from"),
        F.least("ends", (hour + 1) * HOUR_MICROS).alias("to"))
    means = segments.groupBy("project_id", "hour").agg(
        (F.sum(F.col("slots") * (F.col("to") - F.col("from"))) / F.lit(float(HOUR_MICROS))).alias("avg_slots"))
    changes = segments.select("project_id", "hour", F.inline(F.array(
        F.struct(F.col("from").alias("at"), F.col("slots").alias("delta")), F.struct(F.col("to").alias("at"), (-F.col("slots")).alias("delta")))))
    return means.join(peak_in_use(changes, ["project_id", "hour"]), ["project_id", "hour"]).select(
        "project_id", F.timestamp_micros(hour * HOUR_MICROS).alias("hour"), "avg_slots",
        F.greatest("peak", "avg_slots").alias("peak_slots"))  # the sums of a steady hour may differ in their last digit


def capacity_billing_comparison(jobs: DataFrame, job_slots: DataFrame, config: ReportConfig = DEFAULT_CONFIG,
                                slot_hour_price: float = 0.06) -> DataFrame:
    """Monthly query cost per project on demand and by slot hours.

    Jobs without a slot figure are counted apart and left out of both costs.
    A job that the log repeats counts once, by its latest row.
    """
    queries = query_jobs(scoped_jobs(jobs, config)).where("state = 'DONE'").groupBy(*JOB_KEY).agg(
        F.max(F.struct("creation_time", "total_bytes_billed")).alias("job")).select(*JOB_KEY, "job.*")
    measured = F.col("total_slot_ms").isNotNull()
    months = queries.join(job_slots, JOB_KEY, "left").groupBy("project_id", month_start(F.col("creation_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("jobs"), F.count_if(~measured).alias("unmeasured_jobs"),
        dollars(F.coalesce(sum_exact(F.when(measured, billed())), F.lit(0)), config).alias("on_demand_usd"),
        (F.coalesce(sum_exact(F.col("total_slot_ms")), F.lit(0)).cast("double") / F.lit(3.6e6)).alias("slot_hours"),
    )
    return months.withColumn("capacity_usd", F.col("slot_hours") * F.lit(slot_hour_price)).withColumn(
        "capacity_cheaper", F.col("capacity_usd") < F.col("on_demand_usd"))


def run_slot_usage_by_project_hour(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean and peak slots in use per project and hour of one region."""
    prepare(spark)
    return slot_usage_by_project_hour(read_jobs(spark, export_dir), read_job_slots(spark, export_dir), config)


def run_capacity_billing_comparison(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly query cost per project under both kinds of billing."""
    prepare(spark)
    return capacity_billing_comparison(read_jobs(spark, export_dir), read_job_slots(spark, export_dir), config)
