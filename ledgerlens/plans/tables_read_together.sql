-- Pairs of tables that at least three jobs read together, region us, for DuckDB.
WITH k AS (
  SELECT project_id, job_id, coalesce(total_bytes_billed, 0) AS bytes, unnest(referenced_tables) AS r FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY'
    AND state = 'DONE' AND error_result IS NULL AND upper(query) NOT LIKE '%INFORMATION_SCHEMA%'
),
reads AS (
  SELECT DISTINCT project_id, job_id, r.project_id || '.' || r.dataset_id || '.' || r.table_id AS name FROM k
  WHERE r.project_id IS NOT NULL AND r.dataset_id IS NOT NULL AND r.table_id IS NOT NULL
),
costs AS (SELECT project_id, job_id, max(bytes) AS bytes FROM k GROUP BY ALL),
readers AS (SELECT name, count(*) AS jobs FROM reads GROUP BY name),
pairs AS (
  SELECT a.name AS table_a, b.name AS table_b, count(*) AS jobs_together, sum(bytes) / 1099511627776.0 * 6.25 AS est_cost_usd
  FROM reads a JOIN reads b USING (project_id, job_id) JOIN costs USING (project_id, job_id)
  WHERE a.name < b.name GROUP BY ALL HAVING count(*) >= 3
)
SELECT table_a, table_b, jobs_together, x.jobs AS jobs_a, y.jobs AS jobs_b,
       jobs_together::DOUBLE * (SELECT count(DISTINCT (project_id, job_id)) FROM reads) / (x.jobs::DOUBLE * y.jobs) AS lift, est_cost_usd
FROM pairs JOIN readers x ON x.name = table_a JOIN readers y ON y.name = table_b
