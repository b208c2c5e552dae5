-- Wait before start per project, priority and day, region us, for DuckDB.
WITH k AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
),
w AS (SELECT *, date_sub('second', creation_time, start_time) AS wait FROM k WHERE start_time IS NOT NULL)
SELECT project_id, priority, creation_date, count(*) AS jobs, avg(wait) AS mean_wait_s,
       max(wait) AS max_wait_s, count(*) FILTER (WHERE wait > 60) AS over_60s
FROM w GROUP BY ALL
