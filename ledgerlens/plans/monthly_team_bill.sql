-- Query and storage cost per team, region us, June 2024, for DuckDB.
WITH q AS (
  SELECT list_filter(labels, lambda p: p.key = 'team' AND p.value IS NOT NULL)[1].value AS team, count(*) AS query_jobs,
         sum(coalesce(total_bytes_billed, 0)) / 1099511627776.0 * 6.25 AS usd
  FROM jobs
  WHERE region = 'us' AND job_type = 'QUERY'
    AND creation_time >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND creation_time < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  GROUP BY ALL
),
o AS (
  SELECT catalog_name, schema_name,
         max(option_value) FILTER (WHERE option_name = 'storage_billing_model' AND region = 'us') AS model,
         max(option_value) FILTER (WHERE option_name = 'labels') AS labels_text
  FROM dataset_options GROUP BY ALL
),
t AS (
  SELECT CASE WHEN regexp_matches(labels_text, 'STRUCT\("team",\s*"([^"]*)"\)')
              THEN regexp_extract(labels_text, 'STRUCT\("team",\s*"([^"]*)"\)', 1) END AS team,
         CASE WHEN model = 'PHYSICAL' AND table_type = 'BASE TABLE'
              THEN (active_physical_bytes + fail_safe_physical_bytes) * 0.04 + long_term_physical_bytes * 0.02
              ELSE active_logical_bytes * 0.02 + long_term_logical_bytes * 0.01 END / 1073741824.0 AS usd
  FROM table_storage LEFT JOIN o ON project_id = catalog_name AND table_schema = schema_name
  WHERE region = 'us' AND deleted = false
),
s AS (SELECT team, count(*) AS tables, coalesce(sum(floor(usd * 100 + 0.5) / 100), 0) AS usd FROM t GROUP BY ALL)
SELECT coalesce(q.team, s.team) AS team, coalesce(query_jobs, 0) AS query_jobs, coalesce(tables, 0) AS tables,
       coalesce(q.usd, 0) AS query_cost_usd, coalesce(s.usd, 0) AS storage_cost_usd,
       coalesce(q.usd, 0) + coalesce(s.usd, 0) AS total_cost_usd
FROM q FULL JOIN s ON q.team IS NOT DISTINCT FROM s.team
