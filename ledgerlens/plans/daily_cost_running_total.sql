-- Daily query cost per project with month-to-date total, region us, for DuckDB.
WITH q AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month,
         coalesce(total_bytes_billed, 0) AS billed
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY'
),
d AS (SELECT project_id, creation_date, sum(billed) AS b FROM q GROUP BY ALL)
SELECT project_id, creation_date, b / 1099511627776.0 * 6.25 AS est_cost_usd,
       sum(b) OVER (PARTITION BY project_id, date_trunc('month', creation_date) ORDER BY creation_date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 1099511627776.0 * 6.25 AS month_to_date_usd
FROM d
