-- Dataset options of the organization's projects in region us, for DuckDB.
SELECT catalog_name, schema_name, option_name, option_value, region FROM dataset_options
WHERE region = 'us' AND catalog_name IN (
  SELECT project_id FROM table_storage WHERE region = 'us' AND NOT starts_with(project_id, 'sys-'))
