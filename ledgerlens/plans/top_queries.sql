-- The ten costliest query texts, region us, for DuckDB.
WITH q AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month,
         coalesce(total_bytes_billed, 0) AS billed
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY'
)
SELECT query, count(*) AS run_count, sum(billed) / 1099511627776.0 * 6.25 AS total_cost_usd,
       CAST(coalesce(sum(date_sub('second', start_time, end_time)), 0) AS BIGINT) AS total_duration_seconds
FROM q WHERE query IS NOT NULL
GROUP BY ALL
ORDER BY sum(billed) DESC, query
LIMIT 10
