-- Written tables whose data reaches no reader, region us at 2024-07-01, for DuckDB.
WITH RECURSIVE k AS (
  SELECT * FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND state = 'DONE' AND error_result IS NULL
),
w AS (
  SELECT DISTINCT *, destination_table.project_id || '.' || destination_table.dataset_id || '.' || destination_table.table_id AS name
  FROM k WHERE NOT starts_with(destination_table.dataset_id, '_')
),
written AS (
  SELECT name, count(DISTINCT (project_id, job_id)) AS writes, max(end_time) AS last_write_at,
         coalesce(sum(total_bytes_billed) FILTER (WHERE job_type = 'QUERY'), 0) / 1099511627776.0 * 6.25 AS build_cost_usd
  FROM w WHERE name IS NOT NULL GROUP BY name
),
edges AS (
  SELECT DISTINCT src, name AS dst
  FROM (SELECT name, r.project_id || '.' || r.dataset_id || '.' || r.table_id AS src FROM (SELECT name, unnest(referenced_tables) AS r FROM w))
  WHERE src <> name
),
used(name) AS (
  SELECT r.project_id || '.' || r.dataset_id || '.' || r.table_id
  FROM (SELECT unnest(referenced_tables) AS r FROM k
        WHERE job_type = 'QUERY' AND upper(query) NOT LIKE '%INFORMATION_SCHEMA%'
          AND (destination_table.project_id IS NULL OR destination_table.dataset_id IS NULL OR destination_table.table_id IS NULL
               OR starts_with(destination_table.dataset_id, '_')))
  UNION
  SELECT src FROM used JOIN edges ON dst = name
),
models AS (
  SELECT catalog_name, schema_name, max(option_value) AS model FROM dataset_options
  WHERE region = 'us' AND option_name = 'storage_billing_model' GROUP BY ALL
),
costs AS (
  SELECT project_id || '.' || table_schema || '.' || table_name AS name,
         CASE WHEN model = 'PHYSICAL' AND table_type = 'BASE TABLE'
              THEN (active_physical_bytes + fail_safe_physical_bytes) * 0.04 + long_term_physical_bytes * 0.02
              ELSE active_logical_bytes * 0.02 + long_term_logical_bytes * 0.01 END / 1073741824.0 AS usd
  FROM table_storage LEFT JOIN models ON project_id = catalog_name AND table_schema = schema_name
  WHERE region = 'us' AND deleted = false
)
SELECT name AS "table", writes, last_write_at,
       (SELECT count(*) FROM edges WHERE src = name) AS feeds, build_cost_usd,
       coalesce((SELECT sum(floor(usd * 100 + 0.5) / 100) FROM costs WHERE costs.name = written.name), 0) AS storage_cost_usd
FROM written WHERE name NOT IN (SELECT name FROM used WHERE name IS NOT NULL)
