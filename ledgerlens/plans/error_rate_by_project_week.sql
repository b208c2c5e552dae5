-- Weekly failure rate of finished jobs per project and type, region us, for DuckDB.
WITH k AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
)
SELECT project_id, CAST(date_trunc('week', creation_date) AS DATE) AS week, job_type, count(*) AS jobs,
       count(*) FILTER (WHERE error_result IS NOT NULL) AS failed,
       count(*) FILTER (WHERE error_result IS NOT NULL) / count(*) AS failure_rate
FROM k WHERE state = 'DONE' GROUP BY ALL
