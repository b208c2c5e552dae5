-- Live tables above 9900 partitions, region us, for DuckDB.
SELECT project_id, table_schema AS dataset_id, table_name AS table_id, total_partitions
FROM table_storage WHERE region = 'us' AND deleted = false AND total_partitions > 9900
