-- Most expensive query job per user and day, region us, for DuckDB.
WITH q AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month,
         coalesce(total_bytes_billed, 0) AS billed
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY'
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_email, creation_date
                               ORDER BY total_bytes_billed DESC, job_id, project_id) AS rn
  FROM q WHERE total_bytes_billed IS NOT NULL
)
SELECT user_email, creation_date, job_id, project_id, total_bytes_billed,
       total_bytes_billed / 1099511627776.0 * 6.25 AS est_cost_usd
FROM r WHERE rn = 1
