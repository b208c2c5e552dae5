"""Workload summaries of the job log: types, failures, users, waits and runs.

These answer "what ran, how well, and for whom" per day, week or month.
Grouped counts are hash aggregations with map-side partial aggregation.
Where a report needs exact distinct rows, rows are identified by a
fingerprint so that only narrow columns are shuffled.  Per-day top-k and
per-user sessions avoid putting a hot day or a hot user in one unbounded
window: top-k ranks in salted buckets first, and sessions use Spark's
merging session windows, which pre-merge sessions before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.functions import (
    TIB,
    creation_date,
    is_service_account,
    month_start,
    seconds_between,
    sum_exact,
    ts_literal,
    whole_hours_until,
)
from ledgerlens.operators.jobs import query_jobs
from ledgerlens.operators.rows import ROW_FINGERPRINT, distinct_rows, row_fingerprint, top_k_per_group
from ledgerlens.plans.runners import over_job_log
from ledgerlens.sources.tables import in_scope, scoped_jobs


def _dated(jobs: DataFrame, config: ReportConfig) -> DataFrame:
    return scoped_jobs(jobs, config).withColumns({
        "creation_date": creation_date(F.col("creation_time")),
        "month": month_start(F.col("creation_time")),
    })


def _failed() -> Column:
    return F.col("error_result").isNotNull()


def _query_cost(config: ReportConfig) -> Column:
    """Aggregate: dollars of the billed bytes of query rows, NULL as 0."""
    query_bytes = F.when(F.col("job_type") == "QUERY", F.coalesce(F.col("total_bytes_billed"), F.lit(0)))
    total = F.coalesce(sum_exact(query_bytes), F.lit(0)).cast("double")
    return total / F.lit(TIB) * F.lit(config.query_price_per_tib)


def jobs_by_type_day(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG, by: Sequence[str] = ()) -> DataFrame:
    """Jobs and failed jobs per job type and day, and per further job columns ``by``."""
    return _dated(jobs, config).groupBy(*by, "creation_date", "job_type").agg(
        F.count(F.lit(1)).alias("job_count"), F.count_if(_failed()).alias("failed_count"),
    )


def failed_jobs_by_reason(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Failed jobs per day, type and reason, with the projects and users hit."""
    failed = _dated(jobs, config).where(_failed()).withColumn("error_reason", F.col("error_result.reason"))
    return failed.groupBy("creation_date", "job_type", "error_reason").agg(
        F.count(F.lit(1)).alias("failed_jobs"),
        F.count_distinct("project_id").alias("projects"),
        F.count_distinct("user_email").alias("users"),
    )


def cache_hit_rate_by_user(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of each user's finished queries served from the cache, per month."""
    finished = query_jobs(_dated(jobs, config)).where(
        (F.col("state") == "DONE") & F.col("cache_hit").isNotNull()
    )
    counts = finished.groupBy("user_email", "month").agg(
        F.count(F.lit(1)).alias("queries"), F.count_if(F.col("cache_hit")).alias("cache_hits"),
    )
    return counts.withColumn("cache_hit_rate", F.col("cache_hits") / F.col("queries"))


def user_activity_summary(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per user: first and last job, active days, jobs by type, failures, cost."""
    return _dated(jobs, config).groupBy("user_email").agg(
        F.min("creation_time").alias("first_job_at"),
        F.max("creation_time").alias("last_job_at"),
        F.count_distinct("creation_date").alias("active_days"),
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(F.col("job_type") == "QUERY").alias("query_jobs"),
        F.count_if(_failed()).alias("failed_jobs"),
        F.count_distinct("project_id").alias("projects"),
        _query_cost(config).alias("est_cost_usd"),
    )


def error_rate_by_project_week(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weekly failure rate of finished jobs per project and job type."""
    done = _dated(jobs, config).where(F.col("state") == "DONE").withColumn(
        "week", F.to_date(F.date_trunc("week", F.col("creation_time")))
    )
    counts = done.groupBy("project_id", "week", "job_type").agg(
        F.count(F.lit(1)).alias("jobs"), F.count_if(_failed()).alias("failed"),
    )
    return counts.withColumn("failure_rate", F.col("failed") / F.col("jobs"))


def daily_active_users(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact distinct users, service accounts and people per project and day.

    Users are counted in two aggregation steps (per user, then per day), so
    each distinct count is a plain count and there is no row expansion.
    """
    per_user = _dated(jobs, config).groupBy("project_id", "creation_date", "user_email").agg(
        F.count(F.lit(1)).alias("_jobs")
    )
    service = is_service_account(F.col("user_email"), config.service_account_suffix)
    has_user = F.col("user_email").isNotNull()
    return per_user.groupBy("project_id", "creation_date").agg(
        F.sum("_jobs").cast("bigint").alias("jobs"),
        F.count("user_email").alias("users"),
        F.count_if(has_user & service).alias("service_accounts"),
        F.count_if(has_user & ~service).alias("humans"),
        F.coalesce(F.sum(F.when(~has_user, F.col("_jobs"))), F.lit(0)).cast("bigint").alias("null_user_jobs"),
    )


def queue_time_by_priority(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Wait before start per project, priority and day: count, mean, worst."""
    started = _dated(jobs, config).where(F.col("start_time").isNotNull()).withColumn(
        "wait", seconds_between(F.col("creation_time"), F.col("start_time"))
    )
    return started.groupBy("project_id", "priority", "creation_date").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.avg("wait").alias("mean_wait_s"),
        F.max("wait").alias("max_wait_s"),
        F.count_if(F.col("wait") > 60).alias("over_60s"),
    )


def _nearest_rank(column: str, fraction: float) -> Column:
    """Smallest value with at least ceil(fraction * n) values at or below it."""
    return F.expr(f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY {column})").cast("bigint")


def query_duration_quantiles(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact nearest-rank median, p90 and p99 query run time per project-month.

    The percentile aggregate keeps a count per distinct duration and merges
    partial maps, so its state grows with distinct values, not with rows.
    """
    done = query_jobs(_dated(jobs, config)).where(F.col("state") == "DONE").withColumn(
        "duration", seconds_between(F.col("start_time"), F.col("end_time"))
    )
    return done.groupBy("project_id", "month").agg(
        F.count(F.lit(1)).alias("finished"),
        F.count("duration").alias("with_duration"),
        _nearest_rank("duration", 0.5).alias("p50_s"),
        _nearest_rank("duration", 0.9).alias("p90_s"),
        _nearest_rank("duration", 0.99).alias("p99_s"),
    )


def slow_queries(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG, k: int = 20) -> DataFrame:
    """The ``k`` longest finished queries of each day (exact repeats once)."""
    queries = query_jobs(scoped_jobs(jobs, config))
    keep = ["creation_time", "job_id", "project_id", "user_email", "start_time", "end_time",
            "total_bytes_billed"]
    timed = distinct_rows(queries, keep).withColumns({
        "creation_date": creation_date(F.col("creation_time")),
        "duration_seconds": seconds_between(F.col("start_time"), F.col("end_time")),
    }).where(F.col("duration_seconds").isNotNull())
    order = [F.col("duration_seconds").desc(), F.col("job_id").asc(), F.col("project_id").asc(),
             F.col("user_email").asc_nulls_last(), F.col("total_bytes_billed").asc_nulls_last()]
    ranked = top_k_per_group(
        timed.select("creation_date", "job_id", "project_id", "user_email", "duration_seconds",
                     "total_bytes_billed"),
        ["creation_date"], order, k,
    )
    return ranked.select("creation_date", "rank", "job_id", "project_id", "user_email",
                         "duration_seconds", "total_bytes_billed")


def long_running_jobs(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG, threshold_hours: int = 6) -> DataFrame:
    """Jobs with no finished row that have been open at least the threshold.

    Per job the latest row is chosen (a RUNNING row over a PENDING one at
    the same time) with a mergeable max over a struct.
    """
    state_rank = F.when(F.col("state") == "RUNNING", 2).when(F.col("state") == "PENDING", 1).otherwise(0)
    per_job = scoped_jobs(jobs, config).groupBy("project_id", "job_id").agg(
        F.max(F.col("state") == "DONE").alias("_done"),
        F.max(F.struct(F.col("creation_time"), state_rank.alias("rank"), F.col("state"),
                       F.col("user_email"))).alias("_latest"),
    )
    as_of = ts_literal(config.as_of)
    open_jobs = per_job.where(~F.col("_done")).select(
        "project_id", "job_id", F.col("_latest.state").alias("state"),
        F.col("_latest.user_email").alias("user_email"),
        F.col("_latest.creation_time").alias("creation_time"),
        whole_hours_until(F.col("_latest.creation_time"), as_of).alias("hours_open"),
    )
    return open_jobs.where(F.col("hours_open") >= F.lit(threshold_hours))


def query_recurrence(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct jobs and normalized shapes per exact query text (NULL is one).

    Counted on the SHA-256 of the text; each text is then joined back once.
    """
    keyed = scoped_jobs(jobs, config).withColumn("text_key", F.sha2(F.col("query"), 256))
    counts = keyed.groupBy(F.col("text_key").alias("counted_key")).agg(
        F.count_distinct("job_id").alias("recurrence_count"),
        F.count_distinct("query_info.query_hashes.normalized_literals").alias("query_hashes"),
    )
    texts = keyed.select("text_key", "query").dropDuplicates(["text_key"])
    return texts.join(counts, F.col("text_key").eqNullSafe(F.col("counted_key"))).select(
        "query", "recurrence_count", "query_hashes")


def repeated_uncached_queries(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Texts one user ran several times a day without a cache hit, and the waste.

    Groups are keyed by the SHA-256 of the text, which is also the output,
    so the long texts themselves are never shuffled.
    """
    candidates = query_jobs(scoped_jobs(jobs, config)).where(
        (F.col("state") == "DONE") & (F.col("cache_hit") == F.lit(False))
        & F.col("query").isNotNull() & F.col("user_email").isNotNull()
    )
    billed = F.coalesce(F.col("total_bytes_billed"), F.lit(0))
    hashed = candidates.withColumn("query_sha256", F.sha2(F.col("query"), 256))
    runs = distinct_rows(hashed, ["user_email", "creation_time", "query_sha256", "total_bytes_billed"]).select(
        "user_email",
        creation_date(F.col("creation_time")).alias("creation_date"),
        "query_sha256",
        "creation_time",
        billed.alias("billed"),
    )
    groups = runs.groupBy("user_email", "creation_date", "query_sha256").agg(
        F.count(F.lit(1)).alias("runs"),
        sum_exact(F.col("billed")).alias("_bytes"),
        F.min(F.struct(F.col("creation_time"), (-F.col("billed")).alias("neg_billed"))).alias("_first"),
    ).where(F.col("runs") >= 2)
    price = F.lit(config.query_price_per_tib)
    total = F.col("_bytes").cast("double") / F.lit(TIB) * price
    first = (-F.col("_first.neg_billed")).cast("double") / F.lit(TIB) * price
    return groups.select(
        "user_email", "creation_date", "query_sha256", "runs",
        total.alias("est_cost_usd"), (total - first).alias("wasted_cost_usd"),
    )


def label_key_inventory(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Label keys in use: pairs, jobs, projects, distinct values, empty values."""
    pairs = scoped_jobs(jobs, config).select("project_id", "labels", F.posexplode("labels").alias("pos", "pair"))
    key = F.col("pair.key")
    earlier_same_key = F.exists(F.slice("labels", 1, F.col("pos")), lambda p: p["key"].eqNullSafe(key))
    flagged = pairs.select(
        "project_id",
        key.alias("label_key"),
        F.col("pair.value").alias("value"),
        (~F.coalesce(earlier_same_key, F.lit(False))).alias("first_in_row"),
    )
    return flagged.groupBy("label_key").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("first_in_row")).alias("jobs"),
        F.count_distinct("project_id").alias("projects"),
        F.count_distinct("value").alias("values"),
        F.count_if(F.col("value").isNull() | (F.col("value") == "")).alias("empty_or_null"),
    )


def sessions_of(rows: DataFrame, config: ReportConfig = DEFAULT_CONFIG, gap_minutes: int = 30) -> DataFrame:
    """Sessions of already distinct job rows (``user_email`` not NULL).

    A job exactly ``gap_minutes`` after the previous one stays in the
    session, as windows that touch are merged.  Sessions are first built per
    user and day, which spreads the rows of a busy user over many tasks, and
    then joined where they continue past midnight.
    """
    window = F.session_window(F.col("creation_time"), f"{gap_minutes} minutes")
    daily = rows.groupBy("user_email", creation_date(F.col("creation_time")).alias("day"), window.alias("session")).agg(
        F.min("creation_time").alias("session_start"),
        F.max("creation_time").alias("session_end"),
        F.count(F.lit(1)).alias("jobs"),
        _query_cost(config).alias("est_cost_usd"),
    )
    along = Window.partitionBy("user_email").orderBy("session_start")
    idle = F.col("session_start") > F.lag("session_end").over(along) + F.expr(f"INTERVAL {gap_minutes} MINUTES")
    return daily.withColumn("starts", F.coalesce(idle, F.lit(True)).cast("int")).withColumn(
        "session", F.sum("starts").over(along)
    ).groupBy("user_email", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("jobs").alias("jobs"), F.sum("est_cost_usd").alias("est_cost_usd"),
    ).drop("session")


def user_sessions(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG, gap_minutes: int = 30) -> DataFrame:
    """Bursts of a user's jobs separated by more than ``gap_minutes`` idle.

    Exact repeats of a row count once.
    """
    rows = scoped_jobs(jobs, config).where(F.col("user_email").isNotNull())
    kept = distinct_rows(rows, ["user_email", "creation_time", "job_type", "total_bytes_billed"])
    return sessions_of(kept, config, gap_minutes)


run_jobs_by_type_day = over_job_log(jobs_by_type_day)
run_failed_jobs_by_reason = over_job_log(failed_jobs_by_reason)
run_cache_hit_rate_by_user = over_job_log(cache_hit_rate_by_user)
run_user_activity_summary = over_job_log(user_activity_summary)
run_error_rate_by_project_week = over_job_log(error_rate_by_project_week)
run_daily_active_users = over_job_log(daily_active_users)
run_queue_time_by_priority = over_job_log(queue_time_by_priority)
run_query_duration_quantiles = over_job_log(query_duration_quantiles)
run_slow_queries = over_job_log(slow_queries)
run_long_running_jobs = over_job_log(long_running_jobs)
run_query_recurrence = over_job_log(query_recurrence)
run_repeated_uncached_queries = over_job_log(repeated_uncached_queries)
run_label_key_inventory = over_job_log(label_key_inventory)
run_user_sessions = over_job_log(user_sessions)


def hourly_job_concurrency(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Peak and mean number of jobs running at once per project and UTC hour.

    A job runs over [start_time, end_time).  Each job is cut into its hour
    segments; per hour, the running microseconds give the mean, and a sweep
    over the segment starts (+1) and ends (-1), ends first at equal times,
    gives the peak.  The sweep is a window over one project-hour, so its
    size is bounded by the jobs of one hour, never by the whole log.
    """
    rows = scoped_jobs(jobs, config)
    runs = distinct_rows(rows, ["project_id", "start_time", "end_time"]).where(
        F.col("start_time").isNotNull() & F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time"))
    )
    one_hour = F.expr("INTERVAL 1 HOUR")
    hours = F.sequence(
        F.date_trunc("hour", F.col("start_time")),
        F.date_trunc("hour", F.col("end_time") - F.expr("INTERVAL 1 MICROSECOND")),
        one_hour,
    )
    segments = runs.where(F.col("end_time") > F.col("start_time")).select(
        "project_id", "start_time", "end_time", F.explode(hours).alias("hour")
    ).select(
        "project_id",
        "hour",
        F.greatest(F.col("start_time"), F.col("hour")).alias("seg_start"),
        F.least(F.col("end_time"), F.col("hour") + one_hour).alias("seg_end"),
        (F.col("end_time") < F.col("hour") + one_hour).alias("ends_inside"),
    )
    running = segments.groupBy("project_id", "hour").agg(
        (F.sum(F.unix_micros("seg_end") - F.unix_micros("seg_start")) / F.lit(3.6e9)).alias("avg_running")
    )
    events = segments.select(
        "project_id", "hour",
        F.explode(F.when(
            F.col("ends_inside"),
            F.array(F.struct(F.col("seg_start").alias("t"), F.lit(1).alias("delta")),
                    F.struct(F.col("seg_end").alias("t"), F.lit(-1).alias("delta"))),
        ).otherwise(F.array(F.struct(F.col("seg_start").alias("t"), F.lit(1).alias("delta"))))).alias("e"),
    ).select("project_id", "hour", "e.t", "e.delta")
    sweep = Window.partitionBy("project_id", "hour").orderBy("t", "delta").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    peaks = events.select("project_id", "hour", F.sum("delta").over(sweep).alias("running")).groupBy(
        "project_id", "hour"
    ).agg(F.max("running").cast("bigint").alias("peak_running"))
    started = runs.groupBy("project_id", F.date_trunc("hour", F.col("start_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("jobs_started")
    )
    return peaks.join(running, ["project_id", "hour"]).join(started, ["project_id", "hour"], "left").select(
        "project_id", "hour", "peak_running", "avg_running",
        F.coalesce(F.col("jobs_started"), F.lit(0)).cast("bigint").alias("jobs_started"),
    )


run_hourly_job_concurrency = over_job_log(hourly_job_concurrency)


def job_log_quality_report(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Daily counts of each data problem in the exported job log.

    Covers every row of the region, broken creation times included.
    ``exact_repeats`` is rows minus distinct rows; ``superseded`` counts
    distinct unfinished rows of jobs that also have a finished row;
    ``late_rows`` counts rows that finished on a later UTC day than they were
    created, so they reach a day's data after that day has closed.
    """
    rows = in_scope(jobs, config, "project_id")
    floor = ts_literal(config.history_floor)
    flagged = rows.select(
        creation_date(F.col("creation_time")).alias("creation_date"),
        row_fingerprint(rows).alias(ROW_FINGERPRINT),
        "project_id",
        "job_id",
        (F.col("state") != "DONE").alias("unfinished"),
        (F.col("creation_time") < floor).alias("epoch"),
        F.col("user_email").isNull().alias("null_user"),
        ((F.col("job_type") == "QUERY") & F.col("query_info.query_hashes.normalized_literals").isNull())
        .alias("null_hash_query"),
        (F.to_date(F.col("end_time")) > F.to_date(F.col("creation_time"))).alias("late"),
    )
    per_day = flagged.groupBy("creation_date").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - F.count_distinct(ROW_FINGERPRINT)).alias("exact_repeats"),
        F.count_if(F.col("epoch")).alias("epoch_rows"),
        F.count_if(F.col("null_user")).alias("null_user"),
        F.count_if(F.col("unfinished")).alias("unfinished"),
        F.count_if(F.col("null_hash_query")).alias("null_hash_queries"),
        F.count_if(F.col("late")).alias("late_rows"),
    )
    finished_jobs = rows.where(F.col("state") == "DONE").select("project_id", "job_id").distinct()
    superseded = (
        flagged.where(F.col("unfinished"))
        .dropDuplicates([ROW_FINGERPRINT])
        .join(finished_jobs, ["project_id", "job_id"], "left_semi")
        .groupBy("creation_date")
        .agg(F.count(F.lit(1)).alias("superseded"))
    )
    return per_day.join(superseded, "creation_date", "left").select(
        "creation_date", "rows", "exact_repeats", "epoch_rows", "null_user", "unfinished",
        F.coalesce(F.col("superseded"), F.lit(0)).cast("bigint").alias("superseded"),
        "null_hash_queries", "late_rows",
    )


run_job_log_quality_report = over_job_log(job_log_quality_report)
