-- Query count, GiB billed, cost and run time per user and day, region us, for DuckDB.
WITH q AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month,
         coalesce(total_bytes_billed, 0) AS billed
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY'
)
SELECT user_email, creation_date, count(*) AS query_count,
       coalesce(sum(total_bytes_billed), 0) / 1073741824.0 AS gib_billed,
       coalesce(sum(total_bytes_billed), 0) / 1099511627776.0 * 6.25 AS est_cost_usd,
       CAST(sum(date_sub('second', start_time, end_time)) AS BIGINT) AS total_duration_seconds,
       avg(date_sub('second', start_time, end_time)) AS mean_duration_seconds
FROM q GROUP BY ALL
