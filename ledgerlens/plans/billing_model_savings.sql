-- Base-table storage cost per dataset under both billing models, region us, for DuckDB.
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
),
g AS (
  SELECT project_id, dataset_id, model AS current_model, count(*) AS tables, sum(l) AS logical_cost_usd,
         sum(p) AS physical_cost_usd
  FROM t WHERE table_type = 'BASE TABLE' GROUP BY ALL
)
SELECT *, CASE WHEN current_model <> 'PHYSICAL' THEN logical_cost_usd - physical_cost_usd
               ELSE physical_cost_usd - logical_cost_usd END AS switch_saving_usd,
       CASE WHEN current_model <> 'PHYSICAL' THEN logical_cost_usd - physical_cost_usd
               ELSE physical_cost_usd - logical_cost_usd END > 0 AS switch_recommended
FROM g
