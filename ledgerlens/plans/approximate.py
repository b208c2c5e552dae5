"""Approximate and heavy-hitter summaries of the job log.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, 2^14
buckets, about 0.8% relative standard error; small sets are kept as exact
coupon lists), and quantiles use Spark's mergeable quantile
sketch (``percentile_approx``) at rank accuracy 1/10000: both keep a small
fixed-size state per group and merge partial states across partitions, so a
hot project or user costs no more memory than any other.

Heavy hitters (shapes or tables above a share of all rows) are counted
exactly with a partially aggregated ``groupBy`` whose state is one counter
per distinct key, then compared with the exact total; exact counts are
within any stated estimation error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.functions import creation_date, dotted_ref, month_start, seconds_between
from ledgerlens.operators.jobs import query_jobs
from ledgerlens.operators.rows import with_grand_total
from ledgerlens.plans.runners import over_job_log
from ledgerlens.sources.tables import scoped_jobs

# log2 of the number of HyperLogLog buckets of the distinct-count sketches.
SKETCH_LG_K = 14
# Rank accuracy of percentile_approx: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def distinct_sketch(column) -> F.Column:
    """Aggregate: a mergeable HyperLogLog sketch of the column's non-NULL values."""
    return F.hll_sketch_agg(column, SKETCH_LG_K)


def approx_distinct(column) -> F.Column:
    """Aggregate: estimated number of distinct non-NULL values."""
    return F.hll_sketch_estimate(distinct_sketch(column))


def approx_daily_active_users(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Estimated distinct users and query shapes per project and day."""
    dated = scoped_jobs(jobs, config).withColumn("creation_date", creation_date(F.col("creation_time")))
    return dated.groupBy("project_id", "creation_date").agg(
        F.count(F.lit(1)).alias("jobs"),
        approx_distinct("user_email").alias("users"),
        approx_distinct(F.col("query_info.query_hashes.normalized_literals")).alias("query_shapes"),
    )


def approx_tables_read_by_user_month(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Estimated distinct tables each user's queries read per month."""
    complete = F.filter(
        "referenced_tables",
        lambda r: r["project_id"].isNotNull() & r["dataset_id"].isNotNull() & r["table_id"].isNotNull(),
    )
    reads = query_jobs(scoped_jobs(jobs, config)).where(F.col("user_email").isNotNull()).select(
        "user_email", month_start(F.col("creation_time")).alias("month"), complete.alias("reads")
    ).where(F.size("reads") > 0)
    per_read = reads.select("user_email", "month", F.posexplode("reads").alias("pos", "ref"))
    return per_read.groupBy("user_email", "month").agg(
        F.count_if(F.col("pos") == 0).alias("read_jobs"),
        approx_distinct(F.to_json("ref")).alias("tables"),
    )


def approx_query_duration_quantiles(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Estimated p50, p90 and p99 of run time and billed bytes per project-month."""
    done = query_jobs(scoped_jobs(jobs, config)).where(F.col("state") == "DONE").select(
        "project_id",
        month_start(F.col("creation_time")).alias("month"),
        seconds_between(F.col("start_time"), F.col("end_time")).alias("duration"),
        "total_bytes_billed",
    )
    fractions = [0.5, 0.9, 0.99]
    grouped = done.groupBy("project_id", "month").agg(
        F.count(F.lit(1)).alias("finished"),
        F.percentile_approx("duration", fractions, QUANTILE_ACCURACY).alias("_s"),
        F.percentile_approx("total_bytes_billed", fractions, QUANTILE_ACCURACY).alias("_b"),
    )
    return grouped.select(
        "project_id", "month", "finished",
        *[F.col("_s")[i].cast("bigint").alias(f"p{p}_s") for i, p in enumerate((50, 90, 99))],
        *[F.col("_b")[i].cast("bigint").alias(f"p{p}_bytes") for i, p in enumerate((50, 90, 99))],
    )


def frequent_query_shapes(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG,
                          min_share: float = 0.01) -> DataFrame:
    """Query shapes making up at least ``min_share`` of a month's query jobs."""
    shaped = query_jobs(scoped_jobs(jobs, config)).select(
        month_start(F.col("creation_time")).alias("month"),
        F.col("query_info.query_hashes.normalized_literals").alias("query_hash"),
    ).where(F.col("query_hash").isNotNull())
    counts = shaped.groupBy("month", "query_hash").agg(F.count(F.lit(1)).alias("est_jobs"))
    totals = counts.groupBy("month").agg(F.sum("est_jobs").cast("bigint").alias("month_jobs"))
    joined = counts.join(totals, "month")
    return joined.where(F.col("est_jobs") >= F.lit(min_share) * F.col("month_jobs")).select(
        "month", "query_hash", "est_jobs", "month_jobs", (F.col("est_jobs") / F.col("month_jobs")).alias("share"),
    )


def frequent_tables_read(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG,
                         min_share: float = 0.005) -> DataFrame:
    """Tables drawing at least ``min_share`` of all reads by query jobs."""
    refs = query_jobs(scoped_jobs(jobs, config)).select(F.explode("referenced_tables").alias("r"))
    reads = refs.select(
        dotted_ref(F.col("r.project_id"), F.col("r.dataset_id"), F.col("r.table_id")).alias("table_ref")
    ).where(F.col("table_ref").isNotNull())
    counts = reads.groupBy("table_ref").agg(F.count(F.lit(1)).alias("est_reads"))
    joined = with_grand_total(counts, "est_reads", "total_reads")
    return joined.where(F.col("est_reads") >= F.lit(min_share) * F.col("total_reads")).select(
        "table_ref", "est_reads", F.col("total_reads").cast("bigint").alias("total_reads")
    )


run_approx_daily_active_users = over_job_log(approx_daily_active_users)
run_approx_tables_read_by_user_month = over_job_log(approx_tables_read_by_user_month)
run_approx_query_duration_quantiles = over_job_log(approx_query_duration_quantiles)
run_frequent_query_shapes = over_job_log(frequent_query_shapes)
run_frequent_tables_read = over_job_log(frequent_tables_read)
