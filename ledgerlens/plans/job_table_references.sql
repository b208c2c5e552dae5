-- One row per table read by each successful user query, region us, for DuckDB.
WITH k AS (
  SELECT * FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
),
reads AS (
  SELECT * FROM k
  WHERE job_type = 'QUERY' AND state = 'DONE' AND error_result IS NULL
    AND upper(query) NOT LIKE '%INFORMATION_SCHEMA%'
)
SELECT job_id, job_project_id, creation_time, r.project_id AS referenced_project_id,
       r.dataset_id AS referenced_dataset_id, r.table_id AS referenced_table_id
FROM (SELECT job_id, project_id AS job_project_id, creation_time, unnest(referenced_tables) AS r FROM reads)
