-- Writes per destination table, day and type, region us, for DuckDB.
WITH k AS (
  SELECT * FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
),
writes AS (
  SELECT *, destination_table.project_id AS dp, destination_table.dataset_id AS dd, destination_table.table_id AS dt
  FROM k
  WHERE state = 'DONE' AND error_result IS NULL AND destination_table IS NOT NULL
    AND NOT starts_with(destination_table.dataset_id, '_')
)
SELECT dp AS project_id, dd AS dataset_id, dt AS table_id, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
       job_type, count(*) AS writes, max(end_time) AS last_write_at
FROM writes GROUP BY ALL
