"""Exact order statistics per group that no single task has to sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _reached(counted: DataFrame, keys: list[str], by: str) -> DataFrame:
    """Of each group, the row in whose running count (by rising ``by``) the wanted ``position`` falls."""
    along = Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.withColumn("upto", F.sum("n").over(along)).where(
        (F.col("upto") >= F.col("position")) & (F.col("upto") - F.col("n") < F.col("position")))


def lower_median(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The smallest value of each group that at least half of its values do not exceed.

    ``value`` is a non-negative bigint without NULLs.  Values are first
    counted by magnitude, with eleven leading bits, which leaves a group few
    thousand counts at most, and then only the magnitude that holds the
    median is looked at value by value.
    """
    digits = F.length(F.bin(F.col(value)))
    magnitude: Column = F.struct(digits.alias("digits"), F.expr(f"shiftright({value}, greatest(length(bin({value})) - 11, 0))").alias("lead"))
    counted = values.groupBy(*keys, magnitude.alias("magnitude"), value).agg(F.count(F.lit(1)).alias("n"))
    coarse = counted.groupBy(*keys, "magnitude").agg(F.sum("n").alias("n"))
    half = Window.partitionBy(*keys)
    there = _reached(coarse.withColumn("position", F.ceil(F.sum("n").over(half) / 2)), keys, "magnitude").select(
        *keys, "magnitude", (F.col("position") - (F.col("upto") - F.col("n"))).alias("position"))
    return _reached(counted.join(there, [*keys, "magnitude"]), keys, value).select(*keys, value)
