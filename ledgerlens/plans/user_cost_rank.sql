-- Rank of users by monthly query cost within each project, region us, for DuckDB.
WITH q AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month,
         coalesce(total_bytes_billed, 0) AS billed
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY'
),
u AS (SELECT project_id, month, user_email, sum(billed) AS b FROM q GROUP BY ALL)
SELECT project_id, month, user_email, b / 1099511627776.0 * 6.25 AS est_cost_usd,
       rank() OVER (PARTITION BY project_id, month ORDER BY b DESC) AS cost_rank
FROM u
