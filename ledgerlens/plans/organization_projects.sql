-- Projects owning stored tables in region us, system projects excluded, for DuckDB.
SELECT DISTINCT project_id FROM table_storage
WHERE region = 'us' AND project_id IS NOT NULL AND NOT starts_with(project_id, 'sys-')
