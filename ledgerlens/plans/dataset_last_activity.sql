-- Last read of live tables and last write per dataset, region us, for DuckDB.
WITH k AS (
  SELECT * FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
),
reads AS (
  SELECT * FROM k
  WHERE job_type = 'QUERY' AND state = 'DONE' AND error_result IS NULL
    AND upper(query) NOT LIKE '%INFORMATION_SCHEMA%'
),
writes AS (
  SELECT *, destination_table.project_id AS dp, destination_table.dataset_id AS dd, destination_table.table_id AS dt
  FROM k
  WHERE state = 'DONE' AND error_result IS NULL AND destination_table IS NOT NULL
    AND NOT starts_with(destination_table.dataset_id, '_')
),
usage AS (
  SELECT r.project_id, r.dataset_id, r.table_id, max(creation_time) AS last_referenced_at
  FROM (SELECT creation_time, unnest(referenced_tables) AS r FROM reads) GROUP BY ALL
),
live AS (SELECT * FROM table_storage WHERE region = 'us' AND deleted = false),
per_dataset AS (
  SELECT l.project_id, l.table_schema AS dataset_id, count(*) AS live_tables, max(u.last_referenced_at) AS last_read_at
  FROM live l LEFT JOIN usage u
    ON u.project_id = l.project_id AND u.dataset_id = l.table_schema AND u.table_id = l.table_name
  GROUP BY ALL
),
last_writes AS (SELECT dp, dd, max(end_time) AS last_write_at FROM writes GROUP BY ALL)
SELECT p.project_id, p.dataset_id, p.live_tables, p.last_read_at, w.last_write_at
FROM per_dataset p LEFT JOIN last_writes w ON w.dp = p.project_id AND w.dd = p.dataset_id
