-- Query shapes that became 1.5 times slower or costlier than the month before, region us, for DuckDB.
WITH m AS (
  SELECT query_info.query_hashes.normalized_literals AS query_hash,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS runs,
         avg(total_bytes_billed) AS mean_bytes, avg(date_sub('second', start_time, end_time)) AS mean_seconds
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY' AND state = 'DONE'
    AND error_result IS NULL AND cache_hit = false AND query_info.query_hashes.normalized_literals IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 10
),
c AS (
  SELECT a.month, a.query_hash, a.runs, z.runs AS prev_runs, a.mean_bytes, z.mean_bytes AS prev_mean_bytes,
         a.mean_seconds, z.mean_seconds AS prev_mean_seconds,
         coalesce(z.mean_bytes > 0 AND a.mean_bytes >= 1.5 * z.mean_bytes, false) AS costlier,
         coalesce(z.mean_seconds > 0 AND a.mean_seconds >= 1.5 * z.mean_seconds, false) AS slower
  FROM m a JOIN m z ON a.query_hash = z.query_hash AND z.month = a.month - INTERVAL 1 MONTH
)
SELECT * FROM c WHERE costlier OR slower
