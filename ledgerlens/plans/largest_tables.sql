-- The 50 largest live tables by billed size, region us, for DuckDB.
WITH models AS (
  SELECT catalog_name, schema_name, max(option_value) AS pricing_model FROM dataset_options
  WHERE region = 'us' AND option_name = 'storage_billing_model' GROUP BY ALL
),
t AS (
  SELECT s.project_id, s.table_schema AS dataset_id, s.table_name AS table_id,
         coalesce(m.pricing_model, 'LOGICAL') AS billed_model,
         CASE WHEN coalesce(m.pricing_model, 'LOGICAL') = 'PHYSICAL' THEN total_physical_bytes ELSE total_logical_bytes END AS b
  FROM table_storage s LEFT JOIN models m ON s.project_id = m.catalog_name AND s.table_schema = m.schema_name
  WHERE s.region = 'us' AND s.deleted = false
),
r AS (
  SELECT row_number() OVER (ORDER BY b DESC, project_id, dataset_id, table_id) AS rank, * FROM t WHERE b IS NOT NULL
)
SELECT rank, project_id, dataset_id, table_id, billed_model, b / 1073741824.0 AS billed_gib FROM r WHERE rank <= 50
