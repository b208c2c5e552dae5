-- Texts a user ran several times a day without a cache hit, region us, for DuckDB.
WITH k AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
),
d AS (
  SELECT DISTINCT * FROM (SELECT * EXCLUDE (creation_date, month) FROM k
    WHERE job_type = 'QUERY' AND state = 'DONE' AND cache_hit = false
      AND query IS NOT NULL AND user_email IS NOT NULL)
),
r AS (
  SELECT user_email, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date, sha256(query) AS query_sha256,
         creation_time, coalesce(total_bytes_billed, 0) AS billed
  FROM d
)
SELECT user_email, creation_date, query_sha256, count(*) AS runs,
       sum(billed) / 1099511627776.0 * 6.25 AS est_cost_usd,
       (sum(billed) - arg_min(billed, struct_pack(c := creation_time, nb := -billed))) / 1099511627776.0 * 6.25 AS wasted_cost_usd
FROM r GROUP BY ALL HAVING count(*) >= 2
