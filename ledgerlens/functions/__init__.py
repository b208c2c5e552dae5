"""Column expressions shared by the reports, all Spark built-ins."""

from ledgerlens.functions.columns import (
    GIB,
    TIB,
    cost_usd,
    creation_date,
    dotted_ref,
    first_label_value,
    gib,
    is_service_account,
    month_start,
    parsed_labels,
    quota_percent,
    round2,
    seconds_between,
    sum_exact,
    ts_literal,
    whole_days_until,
    whole_hours_until,
)

__all__ = [
    "GIB",
    "TIB",
    "cost_usd",
    "creation_date",
    "dotted_ref",
    "first_label_value",
    "gib",
    "is_service_account",
    "month_start",
    "parsed_labels",
    "quota_percent",
    "round2",
    "seconds_between",
    "sum_exact",
    "ts_literal",
    "whole_days_until",
    "whole_hours_until",
]
