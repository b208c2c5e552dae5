-- Reads and writes per table with their balance, region us, for DuckDB.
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
w AS (
  SELECT dp AS project_id, dd AS dataset_id, dt AS table_id, count(*) AS writes, max(creation_time) AS last_write
  FROM writes WHERE dp IS NOT NULL AND dt IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT x.project_id, x.dataset_id, x.table_id, count(DISTINCT job_id) AS reads, max(creation_time) AS last_read
  FROM (SELECT job_id, creation_time, unnest(referenced_tables) AS x FROM reads) GROUP BY ALL
)
SELECT coalesce(w.project_id, r.project_id) AS project_id, coalesce(w.dataset_id, r.dataset_id) AS dataset_id,
       coalesce(w.table_id, r.table_id) AS table_id, CAST(coalesce(w.writes, 0) AS BIGINT) AS writes,
       CAST(coalesce(r.reads, 0) AS BIGINT) AS reads, w.last_write, r.last_read,
       CASE WHEN w.writes IS NOT NULL AND r.reads IS NOT NULL THEN 'both'
            WHEN w.writes IS NOT NULL THEN 'write_only' ELSE 'read_only' END AS kind
FROM w FULL OUTER JOIN r ON w.project_id = r.project_id AND w.dataset_id = r.dataset_id AND w.table_id = r.table_id
