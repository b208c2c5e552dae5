-- Jobs and failed jobs per type and day, region us, for DuckDB.
WITH k AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
)
SELECT creation_date, job_type, count(*) AS job_count, count(*) FILTER (WHERE error_result IS NOT NULL) AS failed_count
FROM k GROUP BY ALL
