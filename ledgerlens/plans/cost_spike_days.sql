-- Project days costing over three times the mean of the seven days before, region us, for DuckDB.
WITH q AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month,
         coalesce(total_bytes_billed, 0) AS billed
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY'
),
d AS (SELECT project_id, creation_date, sum(billed) AS b FROM q GROUP BY ALL),
s AS (
  SELECT d.project_id, d.creation_date, d.b,
         (SELECT coalesce(sum(e.b), 0) FROM d e WHERE e.project_id = d.project_id
            AND e.creation_date >= d.creation_date - 7 AND e.creation_date < d.creation_date) AS before,
         (SELECT min(CAST(j.creation_time AT TIME ZONE 'UTC' AS DATE)) FROM jobs j WHERE j.project_id = d.project_id
            AND j.region = 'us' AND j.creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00') AS first_day
  FROM d
)
SELECT project_id, creation_date, b / 1099511627776.0 * 6.25 AS est_cost_usd,
       before / 1099511627776.0 * 6.25 / 7 AS baseline_usd
FROM s WHERE b > 0 AND creation_date > first_day AND b * 7 > before * 3
