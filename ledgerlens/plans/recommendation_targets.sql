-- Active recommendations of region us by target table, priced from storage, for DuckDB.
WITH storage_rows AS (
WITH reads AS (
  SELECT r.project_id, r.dataset_id, r.table_id,
         max(j.creation_time) AS last_referenced_at, count(DISTINCT j.job_id) AS job_count
  FROM (SELECT job_id, creation_time, unnest(referenced_tables) AS r FROM jobs
        WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
          AND job_type = 'QUERY' AND state = 'DONE' AND error_result IS NULL
          AND upper(query) NOT LIKE '%INFORMATION_SCHEMA%') j
  GROUP BY ALL
),
models AS (
  SELECT catalog_name, schema_name, max(option_value) AS pricing_model
  FROM dataset_options
  WHERE region = 'us' AND option_name = 'storage_billing_model'
  GROUP BY ALL
),
t AS (
  SELECT s.*, s.table_schema AS dataset_id, s.table_name AS table_id,
         coalesce(m.pricing_model, 'LOGICAL') AS dataset_billing_model,
         active_logical_bytes / 1073741824.0 * 0.02 + long_term_logical_bytes / 1073741824.0 * 0.01 AS l,
         (active_physical_bytes / 1073741824.0 + fail_safe_physical_bytes / 1073741824.0) * 0.04 AS p,
         long_term_physical_bytes / 1073741824.0 * 0.02 AS q,
         date_sub('day', storage_last_modified_time, TIMESTAMPTZ '2024-07-01 00:00:00+00') AS dsu
  FROM table_storage s
  LEFT JOIN models m ON s.project_id = m.catalog_name AND s.table_schema = m.schema_name
  WHERE s.region = 'us' AND s.deleted = false
)
SELECT
  t.project_id, t.dataset_id, t.table_id, creation_time, storage_last_modified_time, table_type,
  total_rows, total_partitions, dataset_billing_model,
  CASE WHEN dataset_billing_model = 'PHYSICAL' THEN total_physical_bytes ELSE total_logical_bytes END / 1073741824.0 AS total_gibs,
  CASE WHEN dataset_billing_model = 'PHYSICAL' THEN active_physical_bytes ELSE active_logical_bytes END / 1073741824.0 AS active_gibs,
  CASE WHEN dataset_billing_model = 'PHYSICAL' THEN long_term_physical_bytes ELSE long_term_logical_bytes END / 1073741824.0 AS long_term_gibs,
  sign(x.c) * floor(abs(x.c) * 100 + 0.5) / 100 + 0.0 AS est_monthly_cost_usd,
  coalesce(total_partitions > 9900, false) AS partition_limit_warning,
  sign(l - p + q) * floor(abs(l - p + q) * 100 + 0.5) / 100 + 0.0 AS est_total_cost_diff_physical_pricing,
  'https://console.example.com/warehouse?project=' || t.project_id || '&ws=!1m5!1m4!4m3!1s' || t.project_id
    || '!2s' || t.dataset_id || '!3s' || t.table_id AS table_link,
  'https://console.example.com/warehouse?project=' || t.project_id || '&ws=!1m2!1s' || t.project_id
    || '!2s' || t.dataset_id AS dataset_link,
  dsu AS days_since_last_update,
  date_sub('day', creation_time, TIMESTAMPTZ '2024-07-01 00:00:00+00') AS age_days,
  total_logical_bytes / 1073741824.0 >= 10 AND total_partitions < 1 AS partitioning_recommended,
  r.last_referenced_at,
  date_sub('day', r.last_referenced_at, TIMESTAMPTZ '2024-07-01 00:00:00+00') AS days_since_last_referenced,
  CAST(r.job_count AS BIGINT) AS job_count,
  dsu >= 180 OR date_sub('day', r.last_referenced_at, TIMESTAMPTZ '2024-07-01 00:00:00+00') >= 180 AS table_cleanup_warning,
  t.project_id || '.' || t.dataset_id || '.' || t.table_id AS table_ref
FROM t
CROSS JOIN LATERAL (SELECT CASE WHEN dataset_billing_model = 'PHYSICAL' AND table_type = 'BASE TABLE'
                                THEN p + q ELSE l END AS c) x
LEFT JOIN reads r ON t.project_id = r.project_id AND t.dataset_id = r.dataset_id AND t.table_id = r.table_id

),
targets AS (
  SELECT recommendation_id, subtype, priority, unnest(target_resources) AS target
  FROM recommendations WHERE region = 'us' AND state = 'ACTIVE'
),
parts AS (
  SELECT recommendation_id, subtype, priority,
    CASE WHEN regexp_matches(target, '^//[^/]+/projects/([^/]+)/datasets/([^/]+)/tables/([^/]+)$')
         THEN regexp_extract(target, '^//[^/]+/projects/([^/]+)/datasets/([^/]+)/tables/([^/]+)$', 1) END AS target_project,
    CASE WHEN regexp_matches(target, '^//[^/]+/projects/([^/]+)/datasets/([^/]+)/tables/([^/]+)$')
         THEN regexp_extract(target, '^//[^/]+/projects/([^/]+)/datasets/([^/]+)/tables/([^/]+)$', 2) END AS target_dataset,
    CASE WHEN regexp_matches(target, '^//[^/]+/projects/([^/]+)/datasets/([^/]+)/tables/([^/]+)$')
         THEN regexp_extract(target, '^//[^/]+/projects/([^/]+)/datasets/([^/]+)/tables/([^/]+)$', 3) END AS target_table
  FROM targets
)
SELECT p.recommendation_id, p.subtype, p.priority, p.target_project, p.target_dataset, p.target_table,
       s.total_gibs, s.est_monthly_cost_usd
FROM parts p
LEFT JOIN storage_rows s ON s.project_id = p.target_project AND s.dataset_id = p.target_dataset
  AND s.table_id = p.target_table
