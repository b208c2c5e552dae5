-- Monthly query cost per value of the team label, region us, for DuckDB.
WITH q AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month,
         coalesce(total_bytes_billed, 0) AS billed
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY'
)
SELECT month,
       list_filter(labels, lambda p: p.key = 'team' AND p.value IS NOT NULL)[1].value AS label_value,
       count(*) AS query_count, sum(billed) / 1099511627776.0 * 6.25 AS est_cost_usd
FROM q GROUP BY ALL
