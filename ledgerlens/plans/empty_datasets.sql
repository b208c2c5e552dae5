-- Datasets with options but no live table, region us, for DuckDB.
SELECT catalog_name AS project_id, schema_name AS dataset_id, count(*) AS options,
       list_sort(list(option_name)) AS option_names,
       EXISTS (SELECT 1 FROM table_storage s WHERE s.project_id = o.catalog_name AND s.table_schema = o.schema_name
               AND s.deleted) AS had_tables
FROM dataset_options o
WHERE region = 'us'
  AND NOT EXISTS (SELECT 1 FROM table_storage s WHERE s.region = 'us' AND s.deleted = false
                  AND s.project_id = o.catalog_name AND s.table_schema = o.schema_name)
GROUP BY ALL
