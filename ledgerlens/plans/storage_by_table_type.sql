-- Live tables, rows and GiB per project and table type, region us, for DuckDB.
SELECT project_id, table_type, count(*) AS tables, sum(total_rows) AS total_rows,
       sum(total_logical_bytes / 1073741824.0) AS logical_gib, sum(total_physical_bytes / 1073741824.0) AS physical_gib,
       count(*) FILTER (WHERE total_partitions > 0) AS partitioned
FROM table_storage WHERE region = 'us' AND deleted = false GROUP BY ALL
