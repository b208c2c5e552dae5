-- Tables read by queries that have no storage row at all, region us jobs, for DuckDB.
WITH k AS (
  SELECT * FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
),
reads AS (
  SELECT * FROM k
  WHERE job_type = 'QUERY' AND state = 'DONE' AND error_result IS NULL
    AND upper(query) NOT LIKE '%INFORMATION_SCHEMA%'
),
refs AS (
  SELECT job_id, project_id AS job_project_id, user_email, creation_time, r.project_id AS p, r.dataset_id AS d, r.table_id AS t
  FROM (SELECT *, unnest(referenced_tables) AS r FROM reads)
)
SELECT p AS project_id, d AS dataset_id, t AS table_id,
       count(DISTINCT (job_project_id, job_id)) AS reading_jobs, count(DISTINCT user_email) AS users,
       max(creation_time) AS last_read
FROM refs
WHERE p IS NOT NULL AND d IS NOT NULL AND t IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM table_storage s WHERE s.project_id = p AND s.table_schema = d AND s.table_name = t)
GROUP BY ALL
