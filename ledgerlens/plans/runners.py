"""Turn a plan over the job log into a function of (spark, export_dir)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.session import prepare
from ledgerlens.sources.tables import read_jobs


def over_job_log(plan: Callable[[DataFrame, ReportConfig], DataFrame]):
    """A runner that reads an export folder's job log and applies ``plan``."""

    def run(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
        prepare(spark)
        return plan(read_jobs(spark, export_dir), config)

    run.__name__ = f"run_{plan.__name__}"
    run.__qualname__ = run.__name__
    run.__doc__ = "Reads the job log of an export folder, then: " + (plan.__doc__ or "").splitlines()[0]
    return run
