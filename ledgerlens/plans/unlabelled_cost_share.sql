-- Share of each project's query cost without a usable team label, region us, for DuckDB.
WITH q AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month,
         coalesce(total_bytes_billed, 0) AS billed
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY'
),
t AS (
  SELECT project_id, billed,
         NOT coalesce(len(list_filter(labels, lambda p: p.key = 'team' AND p.value IS NOT NULL AND p.value <> '')) > 0, false) AS unlabelled
  FROM q
)
SELECT project_id, sum(billed) / 1099511627776.0 * 6.25 AS total_cost_usd,
       sum(CASE WHEN unlabelled THEN billed ELSE 0 END) / 1099511627776.0 * 6.25 AS unlabelled_cost_usd,
       CASE WHEN sum(billed) <> 0 THEN sum(CASE WHEN unlabelled THEN billed ELSE 0 END) / sum(billed) END AS unlabelled_share
FROM t GROUP BY ALL
