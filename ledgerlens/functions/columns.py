"""Small column helpers: units, money, rounding, time buckets and labels.

Everything here returns a :class:`pyspark.sql.Column` built from Spark
built-ins, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GIB = float(2**30)
TIB = float(2**40)


def ts_literal(text: str | None) -> Column:
    """A UTC timestamp literal; ``None`` is the current time of the query."""
    if text is None:
        return F.current_timestamp()
    return F.lit(text).cast("timestamp")


def gib(bytes_col: Column) -> Column:
    """Bytes to GiB (2^30 bytes) as a double."""
    return bytes_col / F.lit(GIB)


def cost_usd(bytes_billed: Column, price_per_tib: float) -> Column:
    """On-demand query cost of billed bytes; NULL stays NULL."""
    return bytes_billed / F.lit(TIB) * F.lit(float(price_per_tib))


def sum_exact(bytes_col: Column) -> Column:
    """Exact sum of byte counts, immune to overflow and summation order.

    Byte counts are summed as DECIMAL(38,0); dividing the exact sum once
    gives the same dollars however the rows are partitioned.
    """
    return F.sum(bytes_col.cast("decimal(38,0)"))


def round2(x: Column) -> Column:
    """Round to two decimals, halves away from zero, without negative zero."""
    return F.signum(x) * F.floor(F.abs(x) * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0) + F.lit(0.0)


def quota_percent(job_count: Column, limit: Column | int) -> Column:
    """``round2(100 * job_count / limit)`` computed exactly in integers.

    For a positive limit L and count n this is floor((20000 n + L) / 2L) / 100,
    so exact halves round away from zero with no floating point error.
    """
    limit_col = limit if isinstance(limit, Column) else F.lit(int(limit))
    numerator = job_count.cast("bigint") * F.lit(20000) + limit_col.cast("bigint")
    denominator = limit_col.cast("bigint") * F.lit(2)
    cents = (numerator - numerator % denominator) / denominator
    return cents / F.lit(100.0)


def creation_date(ts: Column) -> Column:
    """UTC calendar day of a timestamp (the session time zone is UTC)."""
    return F.to_date(ts)


def month_start(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(F.to_date(ts), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole elapsed seconds from start to end, truncated; NULL if either is."""
    return F.timestamp_diff("SECOND", start, end)


def whole_days_until(ts: Column, as_of: Column) -> Column:
    """Whole 24-hour periods from ``ts`` until ``as_of``."""
    return F.timestamp_diff("DAY", ts, as_of)


def whole_hours_until(ts: Column, as_of: Column) -> Column:
    """Whole hours from ``ts`` until ``as_of``."""
    return F.timestamp_diff("HOUR", ts, as_of)


def dotted_ref(project: Column, dataset: Column, table: Column) -> Column:
    """``project.dataset.table``; NULL when any part is NULL."""
    return F.concat(project, F.lit("."), dataset, F.lit("."), table)


def parsed_labels(labels: Column) -> Column:
    """``key=value`` pairs sorted by key then value, joined by ``", "``.

    Pairs with a NULL side are skipped; no pairs give ``""``.
    """
    complete = F.filter(labels, lambda p: p["key"].isNotNull() & p["value"].isNotNull())
    texts = F.transform(F.array_sort(complete), lambda p: F.concat(p["key"], F.lit("="), p["value"]))
    return F.coalesce(F.array_join(texts, ", "), F.lit(""))


def first_label_value(labels: Column, key: str) -> Column:
    """Value of the first pair with this key and a non-NULL value, else NULL."""
    matching = F.filter(labels, lambda p: (p["key"] == F.lit(key)) & p["value"].isNotNull())
    return F.try_element_at(matching, F.lit(1))["value"]


def is_service_account(email: Column, suffix: str) -> Column:
    """True when the domain after the last ``@`` ends with the suffix, any case."""
    domain = F.substring_index(email, "@", -1)
    return F.lower(domain).endswith(suffix.lower())
