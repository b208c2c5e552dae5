"""Recommendations of the warehouse: the active list, targets and totals.

The warehouse itself produces recommendations (partition or cluster a
table, add a materialized view, change the billing model); these plans only
read them.  ``recommendations_report`` flattens the active ones,
``recommendation_targets`` expands them to their target tables and prices
those from the storage report, and ``recommendations_by_category`` counts
them with their projected savings.  ``recommendation_effect`` compares what
queries of the target tables billed before and after one was applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.functions import sum_exact
from ledgerlens.operators.jobs import successful_queries
from ledgerlens.plans.storage_report import run_storage_report
from ledgerlens.session import prepare
from ledgerlens.sources.tables import in_scope, read_jobs, read_recommendations, scoped_jobs

# Resource name of a table: //<host>/projects/P/datasets/D/tables/T
TABLE_RESOURCE_PATTERN = r"^//[^/]+/projects/([^/]+)/datasets/([^/]+)/tables/([^/]+)$"


def active_recommendations(recommendations: DataFrame) -> DataFrame:
    """Recommendations whose state is exactly ``ACTIVE``."""
    return recommendations.where(F.col("state") == "ACTIVE")


# The top-level ``overview`` member of the details, if their whole text is one JSON value.
# The parsers ignore what follows a value, so the text is counted as elements of an array,
# alone and before another element: text that closes the array itself fails one of the
# counts.  Counting tolerates single quotes, which from_json is told not to.
OVERVIEW_SQL = """CASE WHEN json_array_length(concat('[', additional_details, ']')) = 1
    AND json_array_length(concat('[', additional_details, ',0]')) = 2
    AND from_json(concat('{"value":', additional_details, '}'), 'value STRING, broken STRING',
      map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'broken')).broken IS NULL
  THEN get_json_object(additional_details, '$.overview') END"""


def recommendations_report(recommendations: DataFrame) -> DataFrame:
    """Active recommendations flattened to text, targets, category and overview.

    ``overview`` is the top-level ``overview`` member of the JSON details, as
    compact JSON for objects and arrays and as plain text for strings.
    """
    return active_recommendations(recommendations).select(
        "project_id",
        "description",
        "target_resources",
        F.col("primary_impact.category").alias("primary_category"),
        F.expr(OVERVIEW_SQL).alias("overview"),
        "state",
        "priority",
    )


TARGET_KEY = ["target_project", "target_dataset", "target_table"]


def _targets(recommendations: DataFrame, *carry: str) -> DataFrame:
    """One row per target with its name parts, NULL where it is no table resource name."""
    targets = recommendations.select(*carry, F.explode("target_resources").alias("target"))
    return targets.select(*carry, *[
        F.when(F.col("target").rlike(TABLE_RESOURCE_PATTERN), F.regexp_extract("target", TABLE_RESOURCE_PATTERN, i)).alias(name)
        for i, name in enumerate(TARGET_KEY, 1)
    ])


def recommendation_targets(recommendations: DataFrame, storage_rows: DataFrame) -> DataFrame:
    """One row per active recommendation and target, priced from storage.

    Targets that are not table resource names get NULL name parts; targets
    without a live table get NULL size and cost.
    """
    parts = _targets(active_recommendations(recommendations), "recommendation_id", "subtype", "priority")
    sizes = storage_rows.select(
        F.col("project_id").alias("target_project"),
        F.col("dataset_id").alias("target_dataset"),
        F.col("table_id").alias("target_table"),
        "total_gibs",
        "est_monthly_cost_usd",
    )
    return parts.join(sizes, ["target_project", "target_dataset", "target_table"], "left").select(
        "recommendation_id", "subtype", "priority", "target_project", "target_dataset",
        "target_table", "total_gibs", "est_monthly_cost_usd",
    )


def recommendations_by_category(recommendations: DataFrame) -> DataFrame:
    """Counts, projected savings and targets per project, subtype, state, category."""
    return recommendations.groupBy(
        "project_id", "subtype", "state", F.col("primary_impact.category").alias("category")
    ).agg(
        F.count(F.lit(1)).alias("recommendations"),
        F.sum("primary_impact.cost_projection.cost").alias("projected_cost"),
        F.sum(F.coalesce(F.size("target_resources"), F.lit(0))).cast("bigint").alias("targets"),
    )


def recommendation_effect(recommendations: DataFrame, jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG,
                          days: int = 30) -> DataFrame:
    """Bytes billed per query of a target table, ``days`` before and after its recommendation was applied.

    Applied are recommendations in state ``SUCCEEDED``, at their last update.
    Successful queries that missed the cache count, each job once per window.

    Reads and windows meet by table and day, so the reads of a busy table are
    spread over as many keys as there are days; the exact window edges are
    checked after that.
    """
    applied = _targets(recommendations.where(F.col("state") == "SUCCEEDED"), "recommendation_id", "subtype", "last_updated_time")
    windows = applied.where(F.col("target_project").isNotNull()).distinct().withColumns({
        "opens": F.col("last_updated_time") - F.expr(f"INTERVAL {days} DAYS"),
        "closes": F.col("last_updated_time") + F.expr(f"INTERVAL {days} DAYS"),
    }).withColumn("day", F.explode(F.sequence(F.to_date("opens"), F.to_date("closes"))))
    reads = successful_queries(scoped_jobs(jobs, config)).where(
        (F.col("cache_hit") == F.lit(False)) & F.col("total_bytes_billed").isNotNull()
    ).select(
        "project_id", "job_id", "creation_time", "total_bytes_billed", F.to_date("creation_time").alias("day"),
        F.explode(F.array_distinct("referenced_tables")).alias("ref"),
    ).select("*", *[F.col(f"ref.{part}").alias(name) for part, name in zip(("project_id", "dataset_id", "table_id"), TARGET_KEY)])
    key = ["recommendation_id", "subtype", *TARGET_KEY]
    inside = reads.join(windows, [*TARGET_KEY, "day"]).where(
        (F.col("creation_time") >= F.col("opens")) & (F.col("creation_time") < F.col("closes")))
    per_job = inside.groupBy(*key, (F.col("creation_time") < F.col("last_updated_time")).alias("before"), "project_id", "job_id").agg(
        F.max("total_bytes_billed").alias("billed"))
    sides = {"before": F.col("before"), "after": ~F.col("before")}
    effects = per_job.groupBy(*key).agg(
        *[F.count_if(side).alias(f"{name}_jobs") for name, side in sides.items()],
        *[(sum_exact(F.when(side, F.col("billed"))).cast("double") / F.count_if(side)).alias(f"{name}_mean_bytes")
          for name, side in sides.items()],
    )
    before, after = F.col("before_mean_bytes"), F.col("after_mean_bytes")
    return windows.select(*key).distinct().join(effects, key, "left").select(
        *key, *[F.coalesce(f"{name}_jobs", F.lit(0)).cast("bigint").alias(f"{name}_jobs") for name in sides],
        before, after, F.when(before != 0, F.lit(100.0) * (after - before) / before).alias("change_pct"),
    )


def _scoped(spark: SparkSession, export_dir: str, config: ReportConfig) -> DataFrame:
    prepare(spark)
    return in_scope(read_recommendations(spark, export_dir), config, "project_id")


def run_recommendations_report(spark: SparkSession, export_dir: str,
                               config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active recommendations of one region, flattened."""
    return recommendations_report(_scoped(spark, export_dir, config))


def run_recommendation_targets(spark: SparkSession, export_dir: str,
                               config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active recommendations expanded to targets with their storage size and cost."""
    return recommendation_targets(_scoped(spark, export_dir, config),
                                  run_storage_report(spark, export_dir, config))


def run_recommendations_by_category(spark: SparkSession, export_dir: str,
                                    config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recommendation counts and projected savings of one region."""
    return recommendations_by_category(_scoped(spark, export_dir, config))


def run_recommendation_effect(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bytes billed per query of the target tables of applied recommendations, before and after."""
    return recommendation_effect(_scoped(spark, export_dir, config), read_jobs(spark, export_dir), config)
