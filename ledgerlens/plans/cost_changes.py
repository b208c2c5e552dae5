"""What changed in the query bill from month to month, and who pays for a month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.functions import first_label_value, seconds_between, sum_exact
from ledgerlens.operators.jobs import successful
from ledgerlens.plans.job_costs import billed, dollars, scoped_queries
from ledgerlens.plans.runners import over_job_log
from ledgerlens.plans.storage_report import load_storage_inputs, monthly_cost, tables_with_billing_model
from ledgerlens.plans.storage_summaries import dataset_settings
from ledgerlens.session import prepare
from ledgerlens.sources.tables import read_dataset_options, read_jobs

SHAPE = "query_info.query_hashes.normalized_literals"


def beside_previous_month(monthly: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Each key's values of a month beside those of the calendar month before, as ``prev_<value>``.

    ``monthly`` has one row per key and ``month``; NULL keys are keys too.  A
    row stands for every month in which the key or its previous month has
    values; the missing side is NULL.  Rows are offered to both months and
    grouped, which reads the input once where a self-join reads it twice.
    """
    offered = monthly.withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("month", F.add_months("month", F.col("later")))
    return offered.groupBy(*keys, "month").agg(
        *[F.max(F.when(F.col("later") == 0, F.col(v))).alias(v) for v in values],
        *[F.max(F.when(F.col("later") == 1, F.col(v))).alias(f"prev_{v}") for v in values])


def cost_change_drivers(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each project's monthly change in query cost, split into new, stopped, more frequent and dearer queries.

    Queries are told apart by their shape, the text without literal values;
    those without one count as one shape.  Only months that follow a month
    with queries have a row.
    """
    shapes = scoped_queries(jobs, config).groupBy("project_id", "month", F.col(SHAPE).alias("shape")).agg(
        F.count(F.lit(1)).alias("runs"), sum_exact(billed()).alias("bytes"))
    both = beside_previous_month(shapes, ["project_id", "shape"], ["runs", "bytes"])
    now, before = (F.coalesce(c, F.lit(0)).cast("decimal(38,0)") for c in ("bytes", "prev_bytes"))
    usd_now, usd_before = dollars(now, config), dollars(before, config)
    is_new, is_stopped = F.col("prev_runs").isNull(), F.col("runs").isNull()
    usd_per_run = usd_before / F.col("prev_runs")

    def total(part: F.Column, where: F.Column) -> F.Column:
        return F.sum(F.when(where, part).otherwise(0.0))

    largest = F.min(F.when(F.col("shape").isNotNull(), F.struct((-F.abs(now - before)).alias("change"), "shape")))
    return both.groupBy("project_id", "month").agg(
        dollars(F.sum(now - before), config).alias("change_usd"),
        total(usd_now, is_new).alias("new_usd"),
        total(-usd_before, is_stopped).alias("stopped_usd"),
        total((F.col("runs") - F.col("prev_runs")) * usd_per_run, ~is_new & ~is_stopped).alias("runs_usd"),
        total(usd_now - F.col("runs") * usd_per_run, ~is_new & ~is_stopped).alias("per_run_usd"),
        largest["shape"].alias("top_hash"),
        F.count("runs").alias("shapes_now"), F.count("prev_runs").alias("shapes_before"),
    ).where("shapes_now > 0 AND shapes_before > 0").drop("shapes_now", "shapes_before")


def query_regressions(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG, least_runs: int = 10,
                      factor: float = 1.5) -> DataFrame:
    """Query shapes whose mean bytes or duration grew by ``factor`` since the month before.

    Cached results say nothing about a query's work and are left out, as are
    shapes with fewer than ``least_runs`` runs in either month.
    """
    runs = successful(scoped_queries(jobs, config)).where(~F.col("cache_hit") & F.col(SHAPE).isNotNull())

    def mean(x: F.Column) -> F.Column:
        return F.try_divide(sum_exact(x).cast("double"), F.count(x).cast("double"))

    monthly = runs.groupBy(F.col(SHAPE).alias("query_hash"), "month").agg(
        F.count(F.lit(1)).alias("runs"), mean(F.col("total_bytes_billed")).alias("mean_bytes"),
        mean(seconds_between(F.col("start_time"), F.col("end_time"))).alias("mean_seconds"),
    ).where(F.col("runs") >= least_runs)
    both = beside_previous_month(monthly, ["query_hash"], ["runs", "mean_bytes", "mean_seconds"])

    def grew(value: str) -> F.Column:
        before = F.col(f"prev_{value}")
        return F.coalesce((before > 0) & (F.col(value) >= F.lit(factor) * before), F.lit(False))

    return both.where(F.col("runs").isNotNull() & F.col("prev_runs").isNotNull()).select(
        "month", "query_hash", "runs", "prev_runs", "mean_bytes", "prev_mean_bytes", "mean_seconds", "prev_mean_seconds",
        grew("mean_bytes").alias("costlier"), grew("mean_seconds").alias("slower"),
    ).where("costlier OR slower")


def monthly_team_bill(table_storage: DataFrame, dataset_options: DataFrame, settings: DataFrame, jobs: DataFrame,
                      config: ReportConfig = DEFAULT_CONFIG, month: str = "2024-06-01") -> DataFrame:
    """Query cost of one month and monthly storage cost per team; what has no team is billed to NULL.

    A query belongs to the team in its labels, a table to the team in its
    dataset's ``settings`` (see :func:`dataset_settings`).
    """
    queries = scoped_queries(jobs, config).where(F.col("month") == F.lit(month).cast("date")).groupBy(
        first_label_value(F.col("labels"), "team").alias("team")).agg(
        F.count(F.lit(1)).alias("query_jobs"), dollars(sum_exact(billed()), config).alias("query_cost_usd"))
    tables = tables_with_billing_model(table_storage, dataset_options, config).join(
        settings.select("project_id", "dataset_id", "team"), ["project_id", "dataset_id"], "left").groupBy("team").agg(
        F.count(F.lit(1)).alias("tables"), F.coalesce(F.sum(monthly_cost(config)), F.lit(0.0)).alias("storage_cost_usd"))
    bill = queries.unionByName(tables, allowMissingColumns=True).groupBy("team").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("query_jobs", "tables", "query_cost_usd", "storage_cost_usd")])
    return bill.withColumn("total_cost_usd", F.col("query_cost_usd") + F.col("storage_cost_usd"))


run_cost_change_drivers = over_job_log(cost_change_drivers)
run_query_regressions = over_job_log(query_regressions)


def run_monthly_team_bill(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The bill per team of one region and month."""
    prepare(spark)
    storage, options = load_storage_inputs(spark, export_dir, config)
    settings = dataset_settings(read_dataset_options(spark, export_dir))
    return monthly_team_bill(storage, options, settings, read_jobs(spark, export_dir), config)
