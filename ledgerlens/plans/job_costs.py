"""Query cost summaries of the job log: who spends, on what, and when.

Every summary starts from the query jobs in scope.  Costs are summed as
exact byte totals (DECIMAL) and converted to dollars once per group, so a
total does not depend on how rows were partitioned.  All groupings are hash
aggregations with map-side partial aggregation; windows only ever run over
already aggregated rows (days of a project, users of a project-month), never
over raw jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.functions import (
    GIB,
    TIB,
    creation_date,
    first_label_value,
    is_service_account,
    month_start,
    seconds_between,
    sum_exact,
)
from ledgerlens.operators.jobs import query_jobs
from ledgerlens.operators.rows import top_k_per_group, with_grand_total
from ledgerlens.plans.jobs_report import text_key
from ledgerlens.plans.runners import over_job_log
from ledgerlens.sources.tables import scoped_jobs



def billed() -> Column:
    """Billed bytes of a job row, NULL counting 0."""
    return F.coalesce(F.col("total_bytes_billed"), F.lit(0))


def dollars(byte_total: Column, config: ReportConfig) -> Column:
    """Dollars of an exact billed-byte total."""
    return byte_total.cast("double") / F.lit(TIB) * F.lit(config.query_price_per_tib)


def billed_sum(config: ReportConfig, name: str = "est_cost_usd", where: Column | None = None) -> Column:
    """Aggregate: cost of the billed bytes of the group (NULL bytes count 0)."""
    amount = billed() if where is None else F.when(where, billed()).otherwise(F.lit(0))
    return dollars(F.coalesce(sum_exact(amount), F.lit(0)), config).alias(name)


def scoped_queries(jobs: DataFrame, config: ReportConfig) -> DataFrame:
    """Query jobs in scope, with ``creation_date`` and ``month``."""
    return query_jobs(scoped_jobs(jobs, config)).withColumns({
        "creation_date": creation_date(F.col("creation_time")),
        "month": month_start(F.col("creation_time")),
    })


def cost_by_user_day(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG, by: Sequence[str] = ()) -> DataFrame:
    """Query count, GiB billed, cost and run time per user and day, and per further job columns ``by``."""
    q = scoped_queries(jobs, config)
    duration = seconds_between(F.col("start_time"), F.col("end_time"))
    billed_total = F.coalesce(sum_exact(F.col("total_bytes_billed")), F.lit(0)).cast("double")
    return q.groupBy(*by, "user_email", "creation_date").agg(
        F.count(F.lit(1)).alias("query_count"),
        (billed_total / F.lit(GIB)).alias("gib_billed"),
        (billed_total / F.lit(TIB) * F.lit(config.query_price_per_tib)).alias("est_cost_usd"),
        F.sum(duration).cast("bigint").alias("total_duration_seconds"),
        F.avg(duration).alias("mean_duration_seconds"),
    )


def cost_by_project_day(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Query count, billed bytes and cost per project and day."""
    return scoped_queries(jobs, config).groupBy("project_id", "creation_date").agg(
        F.count(F.lit(1)).alias("query_count"),
        F.coalesce(sum_exact(billed()), F.lit(0)).cast("bigint").alias("bytes_billed"),
        billed_sum(config),
    )


def cost_by_project_month(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly query cost per project with distinct users and query shapes."""
    return scoped_queries(jobs, config).groupBy("project_id", "month").agg(
        F.count(F.lit(1)).alias("query_count"),
        F.count_distinct("user_email").alias("users"),
        F.count_distinct("query_info.query_hashes.normalized_literals").alias("query_shapes"),
        billed_sum(config),
    )


def cost_by_label(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG, label_key: str = "team") -> DataFrame:
    """Monthly query cost per value of one label; unlabelled cost is the NULL row."""
    q = scoped_queries(jobs, config).withColumn("label_value", first_label_value(F.col("labels"), label_key))
    return q.groupBy("month", "label_value").agg(F.count(F.lit(1)).alias("query_count"), billed_sum(config))


def unlabelled_cost_share(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG,
                          label_key: str = "team") -> DataFrame:
    """Share of each project's query cost without a usable label value."""
    labelled = F.exists(
        F.col("labels"),
        lambda p: (p["key"] == F.lit(label_key)) & p["value"].isNotNull() & (p["value"] != F.lit("")),
    )
    q = scoped_queries(jobs, config).withColumn("unlabelled", ~F.coalesce(labelled, F.lit(False)))
    sums = q.groupBy("project_id").agg(
        billed_sum(config, "total_cost_usd"),
        billed_sum(config, "unlabelled_cost_usd", where=F.col("unlabelled")),
    )
    return sums.withColumn(
        "unlabelled_share",
        F.when(F.col("total_cost_usd") != 0, F.col("unlabelled_cost_usd") / F.col("total_cost_usd")),
    )


def cost_by_query_hash(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Runs, texts, users, cost and run time per normalized query shape."""
    q = scoped_queries(jobs, config).withColumn("query_hash", F.col("query_info.query_hashes.normalized_literals"))
    return q.where(F.col("query_hash").isNotNull()).groupBy("query_hash").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct(F.sha2(F.col("query"), 256)).alias("distinct_texts"),
        F.count_distinct("user_email").alias("users"),
        billed_sum(config),
        F.coalesce(F.sum(seconds_between(F.col("start_time"), F.col("end_time"))), F.lit(0))
        .cast("bigint").alias("total_duration_seconds"),
        F.min("creation_time").alias("first_seen"),
        F.max("creation_time").alias("last_seen"),
    )


def project_cost_share(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each project's share of the organization's query cost over the whole log."""
    per_project = scoped_queries(jobs, config).groupBy("project_id").agg(
        F.coalesce(sum_exact(billed()), F.lit(0)).alias("_bytes")
    )
    shared = with_grand_total(per_project, "_bytes", "_total")
    share = F.when(F.col("_total") != 0, F.col("_bytes").cast("double") / F.col("_total").cast("double"))
    return shared.select(
        "project_id", dollars(F.col("_bytes"), config).alias("est_cost_usd"), share.alias("cost_share"),
    )


def user_cost_rank(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rank of each user by monthly query cost within each project."""
    per_user = scoped_queries(jobs, config).groupBy("project_id", "month", "user_email").agg(
        F.coalesce(sum_exact(billed()), F.lit(0)).alias("_bytes")
    )
    by_cost = Window.partitionBy("project_id", "month").orderBy(F.col("_bytes").desc())
    return per_user.select(
        "project_id", "month", "user_email", dollars(F.col("_bytes"), config).alias("est_cost_usd"),
        F.rank().over(by_cost).cast("bigint").alias("cost_rank"),
    )


def costliest_job_per_user_day(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The query job with the most billed bytes per user and day.

    Ties go to the smallest job id.  Computed as a min over a struct whose
    first field is the negated byte count, so the choice is a mergeable
    aggregate and a user with a huge share of the jobs is no hot window.
    """
    q = scoped_queries(jobs, config).where(F.col("total_bytes_billed").isNotNull())
    best = q.groupBy("user_email", "creation_date").agg(
        F.min(F.struct(
            (-F.col("total_bytes_billed")).alias("neg_bytes"), F.col("job_id"), F.col("project_id"),
        )).alias("best")
    )
    billed = -F.col("best.neg_bytes")
    return best.select(
        "user_email", "creation_date", F.col("best.job_id").alias("job_id"),
        F.col("best.project_id").alias("project_id"), billed.alias("total_bytes_billed"),
        (billed / F.lit(TIB) * F.lit(config.query_price_per_tib)).alias("est_cost_usd"),
    )


def _daily_bytes(jobs: DataFrame, config: ReportConfig) -> DataFrame:
    return scoped_queries(jobs, config).groupBy("project_id", "creation_date").agg(
        F.coalesce(sum_exact(billed()), F.lit(0)).alias("_bytes")
    )


def daily_cost_running_total(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily query cost per project with its month-to-date running total."""
    daily = _daily_bytes(jobs, config)
    month_so_far = (
        Window.partitionBy("project_id", F.trunc("creation_date", "month"))
        .orderBy("creation_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "project_id", "creation_date", dollars(F.col("_bytes"), config).alias("est_cost_usd"),
        dollars(F.sum("_bytes").over(month_so_far), config).alias("month_to_date_usd"),
    )


def cost_spike_days(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG, factor: float = 3.0,
                    baseline_days: int = 7) -> DataFrame:
    """Project days costing more than ``factor`` times the mean of the days before.

    The baseline is the mean over the ``baseline_days`` calendar days before,
    days without queries counting 0; the first day on which a project ran any
    job is never a spike.
    The comparison is made on exact byte totals.
    """
    daily = _daily_bytes(jobs, config).withColumn("_day", F.unix_date("creation_date"))
    first_days = scoped_jobs(jobs, config).groupBy("project_id").agg(F.unix_date(F.min(creation_date(F.col("creation_time")))).alias("_first"))
    by_project = Window.partitionBy("project_id").orderBy("_day")
    before = by_project.rangeBetween(-baseline_days, -1)
    scored = daily.select(
        "project_id", "creation_date", "_bytes",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_before"),
        "_day",
    ).join(first_days, "project_id")
    spikes = scored.where(
        (F.col("_bytes") > 0)
        & (F.col("_day") > F.col("_first"))
        & (F.col("_bytes") * F.lit(baseline_days) > F.col("_before") * F.lit(factor))
    )
    return spikes.select(
        "project_id", "creation_date", dollars(F.col("_bytes"), config).alias("est_cost_usd"),
        (dollars(F.col("_before"), config) / F.lit(float(baseline_days))).alias("baseline_usd"),
    )


def project_cost_month_over_month(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly query cost per project next to the calendar month before."""
    monthly = scoped_queries(jobs, config).groupBy("project_id", "month").agg(
        F.coalesce(sum_exact(billed()), F.lit(0)).alias("_bytes")
    )
    by_month = Window.partitionBy("project_id").orderBy("month")
    prev_is_adjacent = F.lag("month").over(by_month) == F.add_months(F.col("month"), -1)
    with_prev = monthly.select(
        "project_id", "month", dollars(F.col("_bytes"), config).alias("est_cost_usd"),
        F.when(prev_is_adjacent, dollars(F.lag("_bytes").over(by_month), config)).alias("prev_cost_usd"),
    )
    change = F.col("est_cost_usd") - F.col("prev_cost_usd")
    return with_prev.withColumns({
        "change_usd": change,
        "change_pct": F.when(F.col("prev_cost_usd") != 0, F.lit(100.0) * change / F.col("prev_cost_usd")),
    })


def service_account_cost_share(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly query cost per project by service accounts, people and no user."""
    q = scoped_queries(jobs, config)
    service = is_service_account(F.col("user_email"), config.service_account_suffix)
    no_user = F.col("user_email").isNull()
    sums = q.groupBy("project_id", "month").agg(
        F.coalesce(sum_exact(F.when(service, billed())), F.lit(0)).alias("_service"),
        F.coalesce(sum_exact(F.when(~no_user & ~service, billed())), F.lit(0)).alias("_human"),
        F.coalesce(sum_exact(F.when(no_user, billed())), F.lit(0)).alias("_none"),
    )
    total = F.col("_service") + F.col("_human") + F.col("_none")
    return sums.select(
        "project_id", "month",
        dollars(F.col("_service"), config).alias("service_cost_usd"),
        dollars(F.col("_human"), config).alias("human_cost_usd"),
        dollars(F.col("_none"), config).alias("no_user_cost_usd"),
        F.when(total != 0, F.col("_service").cast("double") / total.cast("double")).alias("service_share"),
    )


def statement_type_mix(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of query jobs and cost by statement type per project and month."""
    per_type = scoped_queries(jobs, config).groupBy("project_id", "month", "statement_type").agg(
        F.count(F.lit(1)).alias("jobs"), F.coalesce(sum_exact(billed()), F.lit(0)).alias("_bytes"),
    )
    project_month = Window.partitionBy("project_id", "month")
    month_bytes = F.sum("_bytes").over(project_month)
    return per_type.select(
        "project_id", "month", "statement_type", "jobs",
        dollars(F.col("_bytes"), config).alias("est_cost_usd"),
        (F.col("jobs") / F.sum("jobs").over(project_month)).alias("job_share"),
        F.when(month_bytes != 0, F.col("_bytes").cast("double") / month_bytes.cast("double")).alias("cost_share"),
    )


def top_queries(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` costliest query texts, ties by text, for each value of the job columns ``by``; a top-k report.

    Runs are summed per digest of the text.  Texts, which may be long, are
    fetched only for those that cost at least as much as the k-th.
    """
    q = scoped_queries(jobs, config).where(F.col("query").isNotNull()).withColumn("text_key", text_key())
    key = [*by, "text_key"]
    per_text = q.groupBy(*key).agg(
        F.count(F.lit(1)).alias("run_count"),
        F.coalesce(sum_exact(billed()), F.lit(0)).alias("_bytes"),
        F.coalesce(F.sum(seconds_between(F.col("start_time"), F.col("end_time"))), F.lit(0))
        .cast("bigint").alias("total_duration_seconds"),
    )
    costliest = top_k_per_group(per_text, by, [F.col("_bytes").desc(), F.col("text_key")], k)
    least = costliest.groupBy(*by).agg(F.min("_bytes").alias("_least"))
    # Without groups this is one row, which joins every text.
    candidates = (per_text.join(least, list(by)) if by else per_text.join(F.broadcast(least))).where("_bytes >= _least")
    texts = q.select(*key, "query").join(candidates.select(*key), key, "left_semi").groupBy(*key).agg(F.first("query").alias("query"))
    top = top_k_per_group(candidates.join(texts, key), by, [F.col("_bytes").desc(), F.col("query")], k)
    return top.select(
        *by, "query", "run_count", dollars(F.col("_bytes"), config).alias("total_cost_usd"), "total_duration_seconds",
    )


def bytes_billed_by_table(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Billed bytes of query jobs split evenly over the distinct tables each read."""
    q = scoped_queries(jobs, config).where(F.col("total_bytes_billed").isNotNull())
    distinct_refs = q.select("total_bytes_billed", F.array_distinct("referenced_tables").alias("refs"))
    reading = distinct_refs.where(F.size("refs") > 0)
    shares = reading.select(
        (F.col("total_bytes_billed") / F.size("refs")).alias("share"), F.explode("refs").alias("ref"),
    )
    per_table = shares.groupBy(
        F.col("ref.project_id").alias("project_id"),
        F.col("ref.dataset_id").alias("dataset_id"),
        F.col("ref.table_id").alias("table_id"),
    ).agg(F.count(F.lit(1)).alias("jobs"), F.sum("share").alias("attributed_bytes"))
    return per_table.withColumn(
        "attributed_cost_usd", F.col("attributed_bytes") / F.lit(TIB) * F.lit(config.query_price_per_tib)
    )


run_cost_by_user_day = over_job_log(cost_by_user_day)
run_cost_by_project_day = over_job_log(cost_by_project_day)
run_cost_by_project_month = over_job_log(cost_by_project_month)
run_cost_by_label = over_job_log(cost_by_label)
run_unlabelled_cost_share = over_job_log(unlabelled_cost_share)
run_cost_by_query_hash = over_job_log(cost_by_query_hash)
run_project_cost_share = over_job_log(project_cost_share)
run_user_cost_rank = over_job_log(user_cost_rank)
run_costliest_job_per_user_day = over_job_log(costliest_job_per_user_day)
run_daily_cost_running_total = over_job_log(daily_cost_running_total)
run_cost_spike_days = over_job_log(cost_spike_days)
run_project_cost_month_over_month = over_job_log(project_cost_month_over_month)
run_service_account_cost_share = over_job_log(service_account_cost_share)
run_statement_type_mix = over_job_log(statement_type_mix)
run_top_queries = over_job_log(top_queries)
run_bytes_billed_by_table = over_job_log(bytes_billed_by_table)
