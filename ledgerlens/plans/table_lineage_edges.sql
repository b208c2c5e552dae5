-- Direct data flow between tables, region us, for DuckDB.
WITH k AS (
  SELECT * FROM jobs WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
    AND state = 'DONE' AND error_result IS NULL AND destination_table IS NOT NULL
    AND NOT starts_with(destination_table.dataset_id, '_')
),
pairs AS (
  SELECT job_id, creation_time, r.project_id || '.' || r.dataset_id || '.' || r.table_id AS src,
         destination_table.project_id || '.' || destination_table.dataset_id || '.' || destination_table.table_id AS dst
  FROM (SELECT *, unnest(referenced_tables) AS r FROM k)
),
e AS (SELECT DISTINCT src, dst FROM pairs WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
SELECT src AS source_table, dst AS target_table, count(DISTINCT job_id) AS jobs, max(creation_time) AS last_seen
FROM pairs WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY ALL
