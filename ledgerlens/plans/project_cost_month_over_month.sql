-- Monthly query cost per project next to the month before, region us, for DuckDB.
WITH q AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month,
         coalesce(total_bytes_billed, 0) AS billed
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY'
),
m AS (SELECT project_id, month, sum(billed) / 1099511627776.0 * 6.25 AS c FROM q GROUP BY ALL)
SELECT m.project_id, m.month, m.c AS est_cost_usd, p.c AS prev_cost_usd, m.c - p.c AS change_usd,
       CASE WHEN p.c <> 0 THEN 100.0 * (m.c - p.c) / p.c END AS change_pct
FROM m LEFT JOIN m p ON p.project_id = m.project_id AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
