-- Query count, billed bytes and cost per project and day, region us, for DuckDB.
WITH q AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month,
         coalesce(total_bytes_billed, 0) AS billed
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY'
)
SELECT project_id, creation_date, count(*) AS query_count, CAST(sum(billed) AS BIGINT) AS bytes_billed,
       sum(billed) / 1099511627776.0 * 6.25 AS est_cost_usd
FROM q GROUP BY ALL
