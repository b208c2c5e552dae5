-- Query bytes spent reading tables that should be partitioned, region us, for DuckDB.
WITH k AS (
  SELECT * FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
),
c AS (
  SELECT project_id, table_schema AS dataset_id, table_name AS table_id FROM table_storage
  WHERE region = 'us' AND deleted = false AND total_logical_bytes >= 10737418240 AND total_partitions < 1
),
d AS (SELECT DISTINCT * FROM k WHERE job_type = 'QUERY' AND state = 'DONE' AND error_result IS NULL),
n AS (SELECT row_number() OVER () AS rid, * FROM d),
x AS (SELECT rid, job_id, coalesce(total_bytes_billed, 0) AS billed, unnest(list_distinct(referenced_tables)) AS ref FROM n),
per AS (
  SELECT ref.project_id AS p, ref.dataset_id AS dd, ref.table_id AS t, count(DISTINCT job_id) AS read_jobs, sum(billed) AS b
  FROM x GROUP BY ALL
)
SELECT c.project_id, c.dataset_id, c.table_id, CAST(coalesce(per.read_jobs, 0) AS BIGINT) AS read_jobs,
       CAST(coalesce(per.b, 0) AS BIGINT) AS bytes_billed, coalesce(per.b, 0) / 1099511627776.0 * 6.25 AS est_cost_usd
FROM c LEFT JOIN per ON per.p = c.project_id AND per.dd = c.dataset_id AND per.t = c.table_id
