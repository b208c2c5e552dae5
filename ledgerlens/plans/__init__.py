"""The reports and summaries, each a DataFrame-to-DataFrame plan.

Every module exposes pure functions over input DataFrames plus a ``run_*``
function of ``(spark, export_dir)`` that reads an export folder.  A ``.sql``
file beside a query's module (here or in the sources and streaming
packages) states the same result in plain SQL over the raw tables (default
region, evaluation time and prices) and serves as its test oracle.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent


def available_sql() -> dict[str, str]:
    """All SQL statements stored beside the library's queries, by name."""
    return {p.stem: p.read_text() for p in sorted(_PACKAGE.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    """The SQL statement stored as ``<name>.sql`` beside its query."""
    return available_sql()[name]
