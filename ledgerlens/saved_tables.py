"""Intermediate tables of multi-step operators, kept in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from ledgerlens.session import run_folder

# Shuffle files of a finished write are of no use any more; Spark would keep them until a garbage collection.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Tables saved by the step that is running, see only_result().
_written: ContextVar[list[DataFrame] | None] = ContextVar("written", default=None)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    Later steps read only the columns they need, and an executor that is
    lost costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path, before = run_folder(spark, "tables"), spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    if (written := _written.get()) is not None:
        written.append(table)
    return table


def discard(table: DataFrame) -> None:
    """Deletes the files that :func:`saved` wrote for ``table``, which nothing may read any more."""
    if table not in _folders:
        return
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``step``, with its result saved and all other tables that it saved deleted.

    For steps that write more than they return.
    """

    @wraps(step)
    def run(*args, **kwargs) -> DataFrame:
        written: list[DataFrame] = []
        outer = _written.set(written)
        try:
            result = saved(step(*args, **kwargs))
        finally:
            _written.reset(outer)
        for table in written[:-1]:
            discard(table)
        if (above := _written.get()) is not None:
            above.append(result)
        return result

    return run
