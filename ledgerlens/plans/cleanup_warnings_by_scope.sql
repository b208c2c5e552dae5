-- Cleanup warnings in project and organization scope at 2024-07-01, region us, for DuckDB.
WITH reads AS (
  SELECT r.project_id AS p, r.dataset_id AS d, r.table_id AS n, project_id = r.project_id AS own,
         count(DISTINCT (project_id, job_id)) AS jobs, max(creation_time) AS last_read
  FROM (SELECT *, unnest(referenced_tables) AS r FROM jobs
        WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY' AND state = 'DONE' AND error_result IS NULL
          AND upper(query) NOT LIKE '%INFORMATION_SCHEMA%')
  GROUP BY ALL
),
t AS (
  SELECT s.project_id, table_schema AS dataset_id, table_name AS table_id, creation_time, coalesce(o.jobs, 0) AS own_read_jobs,
         coalesce(x.jobs, 0) AS other_read_jobs, o.last_read AS own_last_read, x.last_read AS other_last_read,
         storage_last_modified_time <= TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 180 DAY AS unmodified
  FROM table_storage s
  LEFT JOIN reads o ON o.own AND s.project_id = o.p AND table_schema = o.d AND table_name = o.n
  LEFT JOIN reads x ON NOT x.own AND s.project_id = x.p AND table_schema = x.d AND table_name = x.n
  WHERE region = 'us' AND deleted = false
)
SELECT * EXCLUDE (unmodified), unmodified OR own_last_read <= TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 180 DAY AS project_warning,
       unmodified OR greatest(own_last_read, other_last_read) <= TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 180 DAY AS organization_warning
FROM t
