"""Approximate summaries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from ledgerlens.plans.approximate import (
    run_approx_daily_active_users,
    run_approx_query_duration_quantiles,
    run_approx_tables_read_by_user_month,
)
from tests.oracle import duckdb_rows

JOBS = """
WITH k AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month
  FROM jobs WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
)
"""


def _within(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.05 * exact)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_daily_active_users_within_error(spark, sf01, folder):
    data = sf01 if folder == "sf01" else sf01.replace("sf0.01", "odd")
    exact = {
        (p, d): (j, u, s)
        for p, d, j, u, s in duckdb_rows(JOBS + """
            SELECT project_id, creation_date, count(*), count(DISTINCT user_email),
                   count(DISTINCT query_info.query_hashes.normalized_literals) FROM k GROUP BY ALL""", data)[1]
    }
    got = run_approx_daily_active_users(spark, data).collect()
    assert len(got) == len(exact)
    for row in got:
        jobs, users, shapes = exact[(row["project_id"], row["creation_date"])]
        assert row["jobs"] == jobs
        assert _within(row["users"], users)
        assert _within(row["query_shapes"], shapes)


def test_tables_read_within_error(spark, sf01):
    exact = {
        (u, m): (j, t)
        for u, m, j, t in duckdb_rows(JOBS + """,
            r AS (SELECT user_email, month, list_filter(referenced_tables, lambda x: x.project_id IS NOT NULL
                    AND x.dataset_id IS NOT NULL AND x.table_id IS NOT NULL) AS refs
                  FROM k WHERE job_type = 'QUERY' AND user_email IS NOT NULL)
            SELECT user_email, month, count(*), (SELECT count(DISTINCT x) FROM (SELECT unnest(refs) AS x
                   FROM r r2 WHERE r2.user_email = r.user_email AND r2.month = r.month))
            FROM r WHERE len(refs) > 0 GROUP BY ALL""", sf01)[1]
    }
    got = run_approx_tables_read_by_user_month(spark, sf01).collect()
    assert len(got) == len(exact)
    for row in got:
        jobs, tables = exact[(row["user_email"], row["month"])]
        assert row["read_jobs"] == jobs
        assert _within(row["tables"], tables)


def _rank_ok(value, ordered, fraction):
    if value is None:
        return not ordered
    n = len(ordered)
    low, high = fraction * n - 0.01 * n - 1, fraction * n + 0.01 * n + 1
    positions = [i + 1 for i, v in enumerate(ordered) if v == value]
    return any(low <= p <= high for p in positions)


def test_duration_quantiles_within_rank_error(spark, sf01):
    cols, rows = duckdb_rows(JOBS + """
        SELECT project_id, month, count(*),
               list_sort(list(date_sub('second', start_time, end_time)) FILTER (WHERE start_time IS NOT NULL
                         AND end_time IS NOT NULL)),
               list_sort(list(total_bytes_billed) FILTER (WHERE total_bytes_billed IS NOT NULL))
        FROM k WHERE job_type = 'QUERY' AND state = 'DONE' GROUP BY ALL""", sf01)
    exact = {(p, m): (n, d, b) for p, m, n, d, b in rows}
    got = run_approx_query_duration_quantiles(spark, sf01).collect()
    assert len(got) == len(exact)
    for row in got:
        n, durations, billed = exact[(row["project_id"], row["month"])]
        assert row["finished"] == n
        for name, f in (("50", 0.5), ("90", 0.9), ("99", 0.99)):
            assert _rank_ok(row[f"p{name}_s"], durations, f)
            assert _rank_ok(row[f"p{name}_bytes"], billed, f)


def test_rank_helper_accepts_exact_nearest_rank():
    ordered = list(range(1, 101))
    assert _rank_ok(ordered[math.ceil(0.9 * 100) - 1], ordered, 0.9)
    assert not _rank_ok(50, ordered, 0.9)
