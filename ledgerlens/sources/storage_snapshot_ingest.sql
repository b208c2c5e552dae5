-- Valid storage snapshot rows with their liveness, for DuckDB.
SELECT project_id, table_schema, table_name, region, creation_time, deleted, table_type, total_rows,
       total_partitions, total_logical_bytes, total_physical_bytes, coalesce(deleted = false, false) AS is_live
FROM table_storage
WHERE project_id IS NOT NULL AND table_schema IS NOT NULL AND table_name IS NOT NULL AND region IS NOT NULL
  AND creation_time IS NOT NULL
  AND coalesce(total_rows, 0) >= 0 AND coalesce(total_partitions, 0) >= 0
  AND coalesce(total_logical_bytes, 0) >= 0 AND coalesce(active_logical_bytes, 0) >= 0
  AND coalesce(long_term_logical_bytes, 0) >= 0 AND coalesce(total_physical_bytes, 0) >= 0
  AND coalesce(active_physical_bytes, 0) >= 0 AND coalesce(long_term_physical_bytes, 0) >= 0
  AND coalesce(fail_safe_physical_bytes, 0) >= 0
  AND coalesce(active_logical_bytes + long_term_logical_bytes = total_logical_bytes, true)
