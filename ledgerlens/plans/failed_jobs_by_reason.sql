-- Failed jobs per day, type and reason, region us, for DuckDB.
WITH k AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
)
SELECT creation_date, job_type, error_result.reason AS error_reason, count(*) AS failed_jobs,
       count(DISTINCT project_id) AS projects, count(DISTINCT user_email) AS users
FROM k WHERE error_result IS NOT NULL GROUP BY ALL
