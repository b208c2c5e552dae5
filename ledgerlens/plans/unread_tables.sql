-- Live tables no successful user query read, region us, for DuckDB.
WITH k AS (
  SELECT * FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
),
reads AS (
  SELECT * FROM k
  WHERE job_type = 'QUERY' AND state = 'DONE' AND error_result IS NULL
    AND upper(query) NOT LIKE '%INFORMATION_SCHEMA%'
),
r AS (SELECT DISTINCT x.project_id, x.dataset_id, x.table_id FROM (SELECT unnest(referenced_tables) AS x FROM reads))
SELECT s.project_id, s.table_schema AS dataset_id, s.table_name AS table_id, s.table_type, s.total_logical_bytes,
       s.storage_last_modified_time
FROM table_storage s
WHERE s.region = 'us' AND s.deleted = false
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.project_id = s.project_id AND r.dataset_id = s.table_schema AND r.table_id = s.table_name)
