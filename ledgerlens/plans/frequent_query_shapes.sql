-- Query shapes with at least 1% of a month's query jobs (exact counts), region us, for DuckDB.
WITH s AS (
  SELECT CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month,
         query_info.query_hashes.normalized_literals AS query_hash
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY'
    AND query_info.query_hashes.normalized_literals IS NOT NULL
),
c AS (SELECT month, query_hash, count(*) AS est_jobs FROM s GROUP BY ALL),
t AS (SELECT month, CAST(sum(est_jobs) AS BIGINT) AS month_jobs FROM c GROUP BY ALL)
SELECT c.month, query_hash, est_jobs, month_jobs, est_jobs / month_jobs AS share
FROM c JOIN t USING (month) WHERE est_jobs >= 0.01 * month_jobs
