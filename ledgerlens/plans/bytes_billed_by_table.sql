-- Billed bytes split evenly over the distinct tables each query read, region us, for DuckDB.
WITH q AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month,
         coalesce(total_bytes_billed, 0) AS billed
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY'
),
r AS (
  SELECT total_bytes_billed, list_distinct(referenced_tables) AS refs FROM q
  WHERE total_bytes_billed IS NOT NULL
),
s AS (
  SELECT total_bytes_billed / len(refs) AS share, unnest(refs) AS ref FROM r WHERE len(refs) > 0
)
SELECT ref.project_id AS project_id, ref.dataset_id AS dataset_id, ref.table_id AS table_id,
       count(*) AS jobs, sum(share) AS attributed_bytes,
       sum(share) / 1099511627776.0 * 6.25 AS attributed_cost_usd
FROM s GROUP BY ALL
