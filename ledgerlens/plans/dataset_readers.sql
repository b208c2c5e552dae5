-- Distinct readers, read jobs and tables per dataset and month, region us, for DuckDB.
WITH k AS (
  SELECT * FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
),
reads AS (
  SELECT * FROM k
  WHERE job_type = 'QUERY' AND state = 'DONE' AND error_result IS NULL
    AND upper(query) NOT LIKE '%INFORMATION_SCHEMA%'
)
SELECT r.project_id AS project_id, r.dataset_id AS dataset_id,
       CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month,
       count(DISTINCT user_email) AS readers, count(DISTINCT job_id) AS read_jobs,
       count(DISTINCT r.table_id) AS tables_read
FROM (SELECT job_id, user_email, creation_time, unnest(referenced_tables) AS r FROM reads)
GROUP BY ALL
