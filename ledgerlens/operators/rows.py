"""Row identity and per-group top-k that stay parallel under skew.

``row_fingerprint`` names an exact row by the SHA-256 of its JSON text, so
"exact repeats count once" needs only a narrow shuffle of fingerprints
instead of shuffling whole rows (query texts run to tens of KB).

``top_k_per_group`` ranks within a group in two stages: first within
(group, salt) buckets, so a group holding a third of all rows is sorted by
many tasks, then over the at most ``salt_buckets * k`` survivors per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_FINGERPRINT = "_row_fingerprint"


def row_fingerprint(df: DataFrame) -> Column:
    """SHA-256 of the row's JSON text; equal exactly for identical rows.

    Timestamps are written with all six decimals, nested ones too, since
    JSON text has milliseconds by default.
    """
    whole = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), whole), 256)


def distinct_rows(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per exact repeat group of ``df``, keeping the listed columns.

    The columns not kept take part in the identity through the fingerprint
    only, so they are never shuffled.
    """
    with_id = df.select(*keep, row_fingerprint(df).alias(ROW_FINGERPRINT))
    return with_id.dropDuplicates([ROW_FINGERPRINT]).drop(ROW_FINGERPRINT)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank", salt: Column | None = None,
                    salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with ranks 1..k.

    ``order`` must make rows of a group distinct for ranks to be
    deterministic.  Rows are first ranked inside (group, salt) buckets, where
    the salt is a hash of the row unless given; only bucket winners reach
    the final per-group ranking.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    if salt is None:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    bucketed = df.withColumn("_salt", salt)
    in_bucket = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = bucketed.withColumn("_r", F.row_number().over(in_bucket)).where(F.col("_r") <= k)
    in_group = Window.partitionBy(*group).orderBy(*order)
    ranked = survivors.withColumn(rank_name, F.row_number().over(in_group).cast("bigint"))
    return ranked.where(F.col(rank_name) <= k).drop("_salt", "_r")


def with_grand_total(df: DataFrame, value: str, total_name: str) -> DataFrame:
    """Adds the sum of ``value`` over all rows as column ``total_name``.

    The total is a global aggregate (partial sums per partition, then one
    row), joined to every row on a constant key with that one-row side
    broadcast: its size is exactly one row whatever the input size.
    """
    total = df.agg(F.sum(value).alias(total_name)).withColumn("_grand_total_key", F.lit(1))
    return (
        df.withColumn("_grand_total_key", F.lit(1))
        .join(F.broadcast(total), "_grand_total_key")
        .drop("_grand_total_key")
    )
