-- User sessions split by more than 30 minutes idle, repeats once, region us, for DuckDB.
WITH k AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
),
d AS (SELECT DISTINCT * FROM (SELECT * EXCLUDE (creation_date, month) FROM k WHERE user_email IS NOT NULL)),
g AS (
  SELECT *, CASE WHEN lag(creation_time) OVER w IS NULL
                   OR creation_time - lag(creation_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM d WINDOW w AS (PARTITION BY user_email ORDER BY creation_time)
),
s AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_email ORDER BY creation_time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT user_email, min(creation_time) AS session_start, max(creation_time) AS session_end, count(*) AS jobs,
       coalesce(sum(CASE WHEN job_type = 'QUERY' THEN coalesce(total_bytes_billed, 0) END), 0)
         / 1099511627776.0 * 6.25 AS est_cost_usd
FROM s GROUP BY user_email, sid
