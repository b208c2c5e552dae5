-- Daily job quota use for region us, written for DuckDB over the raw tables.
WITH kept AS (
  SELECT * FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
),
table_loads AS (
  SELECT
    CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
    destination_table.project_id AS project_id,
    destination_table.dataset_id AS dataset_id,
    destination_table.table_id AS table_id,
    job_type,
    count(job_id) AS job_count
  FROM kept WHERE job_type = 'LOAD'
  GROUP BY ALL
),
project_jobs AS (
  SELECT
    CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
    project_id,
    job_type,
    count(job_id) AS job_count
  FROM kept WHERE job_type IN ('LOAD', 'COPY', 'EXPORT')
  GROUP BY ALL
)
SELECT
  creation_date, project_id, dataset_id, table_id,
  project_id || '.' || dataset_id || '.' || table_id AS source_ref,
  CAST(job_count AS BIGINT) AS job_count,
  CAST((20000 * job_count + 1500) // 3000 AS DOUBLE) / 100 AS quota_utilization_percent,
  'table' AS quota_scope,
  job_type
FROM table_loads
UNION ALL
SELECT
  creation_date, project_id, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
  project_id,
  CAST(job_count AS BIGINT),
  CAST((20000 * job_count + 100000) // 200000 AS DOUBLE) / 100,
  'project',
  job_type
FROM project_jobs
