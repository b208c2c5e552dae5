-- Distinct jobs and shapes per exact query text, region us, for DuckDB.
WITH k AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
)
SELECT query, count(DISTINCT job_id) AS recurrence_count,
       count(DISTINCT query_info.query_hashes.normalized_literals) AS query_hashes
FROM k GROUP BY ALL
