-- The 20 longest finished queries of each day, repeats once, region us, for DuckDB.
WITH k AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
),
d AS (SELECT DISTINCT * FROM (SELECT * EXCLUDE (creation_date, month) FROM k WHERE job_type = 'QUERY')),
t AS (
  SELECT CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date, job_id, project_id, user_email,
         date_sub('second', start_time, end_time) AS duration_seconds, total_bytes_billed
  FROM d WHERE start_time IS NOT NULL AND end_time IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY creation_date ORDER BY duration_seconds DESC, job_id, project_id,
                                    user_email ASC NULLS LAST, total_bytes_billed ASC NULLS LAST) AS rank
  FROM t
)
SELECT creation_date, rank, job_id, project_id, user_email, duration_seconds, total_bytes_billed
FROM r WHERE rank <= 20
