-- Reads across project boundaries per project pair, region us, for DuckDB.
WITH k AS (
  SELECT * FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
),
d AS (
  SELECT DISTINCT * FROM k WHERE job_type = 'QUERY' AND state = 'DONE' AND error_result IS NULL
),
n AS (SELECT row_number() OVER () AS rid, * FROM d),
x AS (
  SELECT rid, job_id, project_id AS job_project, coalesce(total_bytes_billed, 0) AS billed,
         unnest(list_distinct(referenced_tables)) AS ref
  FROM n
),
c AS (SELECT *, ref.project_id AS table_project FROM x WHERE ref.project_id IS NOT NULL AND ref.project_id <> job_project),
b AS (SELECT job_project, table_project, rid, max(billed) AS billed FROM c GROUP BY ALL)
SELECT c.job_project, c.table_project, count(DISTINCT job_id) AS jobs, count(DISTINCT ref) AS tables,
       (SELECT CAST(sum(b.billed) AS BIGINT) FROM b WHERE b.job_project = c.job_project AND b.table_project = c.table_project) AS bytes_billed
FROM c GROUP BY ALL
