-- Nearest-rank run time quantiles of finished queries per project and month, region us, for DuckDB.
WITH k AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
),
d AS (
  SELECT project_id, month, date_sub('second', start_time, end_time) AS duration
  FROM k WHERE job_type = 'QUERY' AND state = 'DONE'
),
g AS (
  SELECT project_id, month, count(*) AS finished, count(duration) AS with_duration,
         list_sort(list(duration) FILTER (WHERE duration IS NOT NULL)) AS v
  FROM d GROUP BY ALL
)
SELECT project_id, month, finished, with_duration,
       CASE WHEN with_duration > 0 THEN v[CAST(ceil(0.5 * with_duration) AS BIGINT)] END AS p50_s,
       CASE WHEN with_duration > 0 THEN v[CAST(ceil(0.9 * with_duration) AS BIGINT)] END AS p90_s,
       CASE WHEN with_duration > 0 THEN v[CAST(ceil(0.99 * with_duration) AS BIGINT)] END AS p99_s
FROM g
