"""Session settings the reports rely on, and the shared folder for state.

Reports bucket jobs by UTC day, so every entry point pins the session time
zone to UTC.  Iterative jobs (lineage closure, graph ranks) and streaming
jobs keep state in the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``; a folder is chosen only when that is unset.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; days and months are UTC buckets."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Reads ``spark.checkpoint.dir``.  Only when it is unset (a local test
    session) does it fall back to a folder inside the session's warehouse
    directory, and registers that as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, lineage cut.

    Used where a plan reads one intermediate result several times: it is
    computed once, and a lost executor re-reads it instead of recomputing
    everything before it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Pieces that a large write's shuffles are cut into before Spark joins small ones again.
SHUFFLE_PIECES = 1000
_PIECES = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_TASK_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@contextmanager
def fine_shuffles(spark: SparkSession, task_bytes: str | None = None) -> Iterator[None]:
    """Within it, shuffles start from many pieces, so that a task's share doesn't grow with the input.

    Adaptive execution joins small pieces but never splits even ones, and
    the session's number of partitions may fit small inputs only.  Pieces
    are joined up to ``task_bytes``, by default the session's own target.
    """
    before = {name: spark.conf.get(name, None) for name in (_PIECES, _TASK_BYTES)}
    spark.conf.set(_PIECES, max(SHUFFLE_PIECES, int(before[_PIECES] or spark.conf.get("spark.sql.shuffle.partitions"))))
    if task_bytes:
        spark.conf.set(_TASK_BYTES, task_bytes)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  scratch: str | None = None) -> SparkSession:
    """A local session configured like the cluster sessions the reports expect.

    For tests and timing runs.  ``scratch`` holds the warehouse, checkpoints
    and event logs of this session.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("ledgerlens")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("LEDGERLENS_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if scratch:
        builder = (
            builder.config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
            .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
            .config("spark.local.dir", f"{scratch}/local")
        )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
