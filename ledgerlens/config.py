"""Report parameters: prices, limits, thresholds, scope and evaluation time.

Every report takes one frozen :class:`ReportConfig`.  The defaults are the
published on-demand prices and daily job quotas of the warehouse whose
metadata the reports read; change them with :func:`dataclasses.replace`.
"""

from __future__ import annotations

from dataclasses import dataclass

# Evaluation time of the metadata export the reports describe by default.
# Pass ``as_of=None`` to evaluate against the current time instead.
DEFAULT_AS_OF = "2024-07-01 00:00:00"


@dataclass(frozen=True)
class ReportConfig:
    """Parameters shared by all reports.

    Prices are USD; storage prices are per GiB-month, the query price is per
    TiB billed.  Timestamps are UTC text, ``YYYY-MM-DD HH:MM:SS``.
    """

    # Which slice of the organization the reports cover.
    region: str = "us"
    scope: str = "ORGANIZATION"  # or "PROJECT"
    project: str | None = None  # required in PROJECT scope

    # Jobs created at or before this instant are a broken export and ignored.
    history_floor: str = "1990-01-01 00:00:00"
    # Evaluation time for ages and open durations; None means "now".
    as_of: str | None = DEFAULT_AS_OF

    # On-demand query price, USD per TiB billed.
    query_price_per_tib: float = 6.25
    # Storage prices, USD per GiB-month.
    active_logical_gib_price: float = 0.02
    long_term_logical_gib_price: float = 0.01
    active_physical_gib_price: float = 0.04
    long_term_physical_gib_price: float = 0.02

    # Warnings and advice.
    partition_warning_threshold: int = 9900
    cleanup_warning_days: int = 180
    partitioning_min_logical_gib: float = 10.0
    default_billing_model: str = "LOGICAL"
    # The saving of a switch to physical billing as the published report
    # computes it adds the long-term physical term instead of subtracting
    # it; True subtracts the whole physical cost.
    corrected_physical_saving: bool = False

    # Daily job quotas.
    load_jobs_per_table_per_day: int = 1500
    load_jobs_per_project_per_day: int = 100_000
    copy_jobs_per_project_per_day: int = 100_000
    export_jobs_per_project_per_day: int = 100_000
    export_job_type: str = "EXPORT"

    # Naming conventions of the warehouse.
    system_project_prefix: str = "sys-"
    link_base: str = "https://console.example.com/warehouse"
    service_account_suffix: str = ".iam.example.com"

    def __post_init__(self) -> None:
        for name in (
            "load_jobs_per_table_per_day",
            "load_jobs_per_project_per_day",
            "copy_jobs_per_project_per_day",
            "export_jobs_per_project_per_day",
        ):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")
        if self.scope not in ("ORGANIZATION", "PROJECT"):
            raise ValueError("scope must be ORGANIZATION or PROJECT")
        if self.scope == "PROJECT" and not self.project:
            raise ValueError("PROJECT scope needs a project")


DEFAULT_CONFIG = ReportConfig()
