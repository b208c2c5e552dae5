-- Runs, texts, users, cost and run time per query shape, region us, for DuckDB.
WITH q AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month,
         coalesce(total_bytes_billed, 0) AS billed
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY'
)
SELECT query_info.query_hashes.normalized_literals AS query_hash, count(*) AS runs,
       count(DISTINCT query) AS distinct_texts, count(DISTINCT user_email) AS users, sum(billed) / 1099511627776.0 * 6.25 AS est_cost_usd,
       CAST(coalesce(sum(date_sub('second', start_time, end_time)), 0) AS BIGINT) AS total_duration_seconds,
       min(creation_time) AS first_seen, max(creation_time) AS last_seen
FROM q WHERE query_info.query_hashes.normalized_literals IS NOT NULL GROUP BY ALL
