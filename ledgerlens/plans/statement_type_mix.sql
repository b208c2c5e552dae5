-- Share of query jobs and cost by statement type per project and month, region us, for DuckDB.
WITH q AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month,
         coalesce(total_bytes_billed, 0) AS billed
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY'
),
t AS (SELECT project_id, month, statement_type, count(*) AS jobs, sum(billed) AS b FROM q GROUP BY ALL)
SELECT project_id, month, statement_type, jobs, b / 1099511627776.0 * 6.25 AS est_cost_usd,
       jobs / sum(jobs) OVER (PARTITION BY project_id, month) AS job_share,
       CASE WHEN sum(b) OVER (PARTITION BY project_id, month) <> 0
            THEN b / sum(b) OVER (PARTITION BY project_id, month) END AS cost_share
FROM t
