-- Per-user activity summary, region us, for DuckDB.
WITH k AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
)
SELECT user_email, min(creation_time) AS first_job_at, max(creation_time) AS last_job_at,
       count(DISTINCT creation_date) AS active_days, count(*) AS jobs,
       count(*) FILTER (WHERE job_type = 'QUERY') AS query_jobs,
       count(*) FILTER (WHERE error_result IS NOT NULL) AS failed_jobs,
       count(DISTINCT project_id) AS projects,
       coalesce(sum(CASE WHEN job_type = 'QUERY' THEN coalesce(total_bytes_billed, 0) END), 0)
         / 1099511627776.0 * 6.25 AS est_cost_usd
FROM k GROUP BY ALL
