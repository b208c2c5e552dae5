-- Monthly storage cost per project under current, logical and physical billing, region us, for DuckDB.
WITH models AS (
  SELECT catalog_name, schema_name, max(option_value) AS pricing_model FROM dataset_options
  WHERE region = 'us' AND option_name = 'storage_billing_model' GROUP BY ALL
),
t AS (
  SELECT s.project_id, s.table_schema AS dataset_id, s.table_name AS table_id, s.table_type,
         coalesce(m.pricing_model, 'LOGICAL') AS model,
         coalesce(total_logical_bytes, 0) AS tlb, coalesce(total_physical_bytes, 0) AS tpb,
         coalesce(active_logical_bytes, 0) / 1073741824.0 * 0.02 + coalesce(long_term_logical_bytes, 0) / 1073741824.0 * 0.01 AS l,
         (coalesce(active_physical_bytes, 0) / 1073741824.0 + coalesce(fail_safe_physical_bytes, 0) / 1073741824.0) * 0.04
           + coalesce(long_term_physical_bytes, 0) / 1073741824.0 * 0.02 AS p
  FROM table_storage s LEFT JOIN models m ON s.project_id = m.catalog_name AND s.table_schema = m.schema_name
  WHERE s.region = 'us' AND s.deleted = false
)
SELECT project_id, count(*) AS live_tables, sum(tlb) / 1073741824.0 AS logical_gib, sum(tpb) / 1073741824.0 AS physical_gib,
       sum(CASE WHEN model = 'PHYSICAL' AND table_type = 'BASE TABLE' THEN p ELSE l END) AS billed_cost_usd,
       sum(l) AS all_logical_usd,
       sum(CASE WHEN table_type = 'BASE TABLE' THEN p ELSE l END) AS all_physical_usd
FROM t GROUP BY ALL
