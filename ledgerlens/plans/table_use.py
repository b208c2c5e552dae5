"""Whether the data that jobs write is ever used, and which tables are used together.

``dead_pipelines`` follows data through all tables built from a table until
it reaches a reader; ``unused_refreshes`` puts each table's refreshes and
reads on one time line; ``tables_read_together`` counts pairs of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.functions import dotted_ref, sum_exact
from ledgerlens.operators.graph import nearest_sources
from ledgerlens.operators.jobs import successful_user_queries, table_writes
from ledgerlens.operators.rows import distinct_rows, with_grand_total
from ledgerlens.plans.job_costs import billed, dollars
from ledgerlens.plans.lineage import lineage_graph
from ledgerlens.plans.runners import over_job_log
from ledgerlens.plans.storage_report import load_storage_inputs, monthly_cost, tables_with_billing_model
from ledgerlens.session import checkpointed, prepare
from ledgerlens.sources.tables import read_jobs, scoped_jobs

TABLE_KEY = ["project_id", "dataset_id", "table_id"]


def _name(table: F.Column) -> F.Column:
    return dotted_ref(*[table[c] for c in TABLE_KEY])


def distinct_writes(jobs: DataFrame, config: ReportConfig) -> DataFrame:
    """Successful writes into fully named tables, exact repeats once, with the query bytes billed."""
    target = F.col("destination_table")
    writes = table_writes(scoped_jobs(jobs, config)).where(_name(target).isNotNull())
    kept = distinct_rows(writes, ["project_id", "job_id", "job_type", "end_time", "total_bytes_billed", "destination_table"])
    return kept.withColumn("query_bytes", F.when(F.col("job_type") == "QUERY", billed()).otherwise(0).cast("decimal(38,0)"))


def finally_read_tables(jobs: DataFrame, config: ReportConfig) -> DataFrame:
    """Tables (``node``) read by user queries whose result went to a reader, not into a stored table."""
    target = F.col("destination_table")
    to_reader = _name(target).isNull() | target["dataset_id"].startswith("_")
    reads = successful_user_queries(scoped_jobs(jobs, config)).where(to_reader)
    return reads.select(F.explode("referenced_tables").alias("ref")).select(
        _name(F.col("ref")).alias("node")).where(F.col("node").isNotNull()).distinct()


def dead_pipelines(table_storage: DataFrame, dataset_options: DataFrame, jobs: DataFrame,
                   config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Written tables whose data reaches no reader, directly or through other tables, with what they cost.

    The search starts at the tables that are read and goes against the flow
    of data, so each table is settled once, cycles or not.
    """
    edges = checkpointed(lineage_graph(jobs, config))
    upstream = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    in_use = nearest_sources(upstream, finally_read_tables(jobs, config)).select(F.col("node").alias("table"))
    # Per job first: a table that one service account rewrites all day is counted by many tasks.
    by_job = distinct_writes(jobs, config).groupBy(_name(F.col("destination_table")).alias("table"), "project_id", "job_id").agg(
        F.max("end_time").alias("end_time"), F.sum("query_bytes").alias("query_bytes"))
    written = by_job.groupBy("table").agg(
        F.count(F.lit(1)).alias("writes"), F.max("end_time").alias("last_write_at"), F.sum("query_bytes").alias("query_bytes"))
    feeds = edges.groupBy(F.col("src").alias("table")).agg(F.count(F.lit(1)).alias("feeds"))
    stored = tables_with_billing_model(table_storage, dataset_options, config).groupBy(
        dotted_ref(*[F.col(c) for c in TABLE_KEY]).alias("table")).agg(F.sum(monthly_cost(config)).alias("storage_cost_usd"))
    return written.join(in_use, "table", "left_anti").join(feeds, "table", "left").join(stored, "table", "left").select(
        "table", "writes", "last_write_at", F.coalesce("feeds", F.lit(0)).cast("bigint").alias("feeds"),
        dollars(F.col("query_bytes"), config).alias("build_cost_usd"),
        F.coalesce("storage_cost_usd", F.lit(0.0)).alias("storage_cost_usd"))


def unused_refreshes(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Refreshes per table that no other query read before the next refresh, with their cost.

    On a table's time line a refresh was used exactly if the next event is a
    read.  The line is put in order day by day, and the days are then joined
    by their first event, so a busy table is not sorted in one task.
    """
    target = F.col("destination_table")
    refreshes = distinct_writes(jobs, config).where(F.col("end_time").isNotNull()).groupBy(
        *[target[c].alias(c) for c in TABLE_KEY], F.col("end_time").alias("at")).agg(F.sum("query_bytes").alias("query_bytes"))
    reads = successful_user_queries(scoped_jobs(jobs, config)).select(
        F.explode("referenced_tables").alias("ref"), "destination_table", F.col("creation_time").alias("at"),
    ).where(_name(F.col("ref")).isNotNull() & ~F.col("ref").eqNullSafe(target)).select("ref.*", "at").distinct()
    # A read at the very end of a refresh sees it, so reads come second.
    events = refreshes.withColumn("is_read", F.lit(False)).unionByName(
        reads.withColumn("is_read", F.lit(True)), allowMissingColumns=True).withColumn("day", F.to_date("at"))
    in_day = Window.partitionBy(*TABLE_KEY, "day").orderBy("at", "is_read")
    events = events.withColumn("read_next", F.lead("is_read").over(in_day))
    days = events.groupBy(*TABLE_KEY, "day").agg(
        F.min(F.struct("at", "is_read"))["is_read"].alias("starts_with_read"), F.max(F.when(~F.col("is_read"), F.col("at"))).alias("last_refresh"))
    table = Window.partitionBy(*TABLE_KEY)
    days = days.select(*TABLE_KEY, "day", F.lead("starts_with_read").over(table.orderBy("day")).alias("next_day_read"),
                       F.max("last_refresh").over(table).alias("last_refresh"))
    unused = ~F.coalesce("read_next", "next_day_read")
    judged = events.where(~F.col("is_read")).join(days, [*TABLE_KEY, "day"]).where(F.col("at") < F.col("last_refresh"))
    return judged.groupBy(*TABLE_KEY).agg(
        F.count(F.lit(1)).alias("refreshes"), F.count_if(unused).alias("unused_refreshes"),
        dollars(F.sum("query_bytes"), config).alias("refresh_cost_usd"),
        dollars(F.sum(F.when(unused, F.col("query_bytes")).otherwise(0)), config).alias("unused_cost_usd"),
    ).where("unused_refreshes > 0")


def tables_read_together(jobs: DataFrame, config: ReportConfig = DEFAULT_CONFIG, least_jobs: int = 3) -> DataFrame:
    """Pairs of tables that at least ``least_jobs`` jobs read together, with lift over chance and cost.

    Jobs that read the same set of tables are counted before sets are turned
    into pairs, so a query that runs every minute adds its pairs once.
    """
    names = F.filter(F.transform("referenced_tables", _name), lambda t: t.isNotNull())
    by_job = successful_user_queries(scoped_jobs(jobs, config)).groupBy("project_id", "job_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(names)))).alias("tables"), F.max(billed()).alias("bytes"))
    sets = by_job.where(F.size("tables") > 0).groupBy("tables").agg(
        F.count(F.lit(1)).alias("jobs"), sum_exact(F.col("bytes")).alias("bytes"))
    sets = checkpointed(with_grand_total(sets, "jobs", "all_jobs"))
    readers = sets.select(F.explode("tables").alias("table"), "jobs").groupBy("table").agg(F.sum("jobs").alias("jobs"))
    first = sets.where(F.size("tables") > 1).select(F.posexplode("tables").alias("at", "table_a"), "tables", "jobs", "bytes", "all_jobs")
    pairs = first.select(
        "table_a", F.explode(F.slice("tables", F.col("at") + 2, F.size("tables"))).alias("table_b"), "jobs", "bytes", "all_jobs",
    ).groupBy("table_a", "table_b").agg(
        F.sum("jobs").alias("jobs_together"), F.sum("bytes").alias("bytes"), F.max("all_jobs").alias("all_jobs"),
    ).where(F.col("jobs_together") >= least_jobs)
    chance = F.col("jobs_a").cast("double") * F.col("jobs_b")
    return pairs.join(readers.toDF("table_a", "jobs_a"), "table_a").join(readers.toDF("table_b", "jobs_b"), "table_b").select(
        "table_a", "table_b", "jobs_together", "jobs_a", "jobs_b",
        (F.col("jobs_together").cast("double") * F.col("all_jobs") / chance).alias("lift"),
        dollars(F.col("bytes"), config).alias("est_cost_usd"))


run_unused_refreshes = over_job_log(unused_refreshes)
run_tables_read_together = over_job_log(tables_read_together)


def run_dead_pipelines(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tables of an export folder that are written but whose data reaches no reader."""
    prepare(spark)
    return dead_pipelines(*load_storage_inputs(spark, export_dir, config), read_jobs(spark, export_dir), config)
