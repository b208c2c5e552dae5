-- Jobs open at least six hours at 2024-07-01 with no finished row, region us, for DuckDB.
WITH k AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
),
j AS (
  SELECT project_id, job_id, bool_or(state = 'DONE') AS done,
         arg_max(struct_pack(s := state, u := user_email, c := creation_time),
                 struct_pack(c := creation_time, r := CASE state WHEN 'RUNNING' THEN 2 WHEN 'PENDING' THEN 1 ELSE 0 END)) AS latest
  FROM k GROUP BY ALL
)
SELECT project_id, job_id, latest.s AS state, latest.u AS user_email, latest.c AS creation_time,
       date_sub('hour', latest.c, TIMESTAMPTZ '2024-07-01 00:00:00+00') AS hours_open
FROM j WHERE NOT done AND date_sub('hour', latest.c, TIMESTAMPTZ '2024-07-01 00:00:00+00') >= 6
