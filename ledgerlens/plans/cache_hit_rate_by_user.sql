-- Cache hit share of finished queries per user and month, region us, for DuckDB.
WITH k AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
)
SELECT user_email, month, count(*) AS queries, count(*) FILTER (WHERE cache_hit) AS cache_hits,
       count(*) FILTER (WHERE cache_hit) / count(*) AS cache_hit_rate
FROM k WHERE job_type = 'QUERY' AND state = 'DONE' AND cache_hit IS NOT NULL GROUP BY ALL
