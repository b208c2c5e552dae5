"""A copy of the job log that may be read by everyone."""

from __future__ import annotations

import os
import secrets
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_CONFIG, ReportConfig
from ledgerlens.functions.sql_text import masked_text
from ledgerlens.session import prepare
from ledgerlens.sources.publish import publish_report
from ledgerlens.sources.tables import read_jobs, scoped_jobs

SECRET_VARIABLE = "LEDGERLENS_PSEUDONYM_SECRET"
BLOCK = 64  # bytes in a block of SHA-256


def pseudonym(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of the text under ``secret``, as hex; NULL stays NULL.

    The secret's key material stands in the query plan, so plans and event
    logs of such jobs must be as closely guarded as the secret.
    """
    key = secret.encode()
    if not 16 <= len(key) <= BLOCK:
        raise ValueError(f"the secret must have 16 to {BLOCK} bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in key.ljust(BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def shareable_job_log(jobs: DataFrame, secret: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The job log with users under pseudonyms and query texts without comments and literal values.

    Error messages are left out, as they quote names and values.
    """
    return scoped_jobs(jobs, config).select(
        "project_id", "job_id", pseudonym(F.col("user_email"), secret).alias("user_key"), "creation_time", "start_time", "end_time",
        "job_type", "statement_type", "state", "cache_hit", F.col("error_result.reason").alias("error_reason"), "total_bytes_billed",
        masked_text(F.col("query")).alias("masked_query"))


def run_shareable_job_log(spark: SparkSession, export_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish the shareable copy of an export folder's job log, replacing the one before, and read it.

    The secret comes from the environment variable ``LEDGERLENS_PSEUDONYM_SECRET``;
    without it each run draws a new one, and pseudonyms differ between runs.
    """
    prepare(spark)
    secret = os.environ.get(SECRET_VARIABLE) or secrets.token_hex(BLOCK // 2)
    config = replace(config, scope="ORGANIZATION")
    publish_report(shareable_job_log(read_jobs(spark, export_dir), secret, config), "ledgerlens_shared", "job_log")
    return spark.table("ledgerlens_shared.job_log")
