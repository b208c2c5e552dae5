-- Tables dropped and created again under the same name, region us, for DuckDB.
SELECT project_id, table_schema AS dataset_id, table_name AS table_id, count(DISTINCT creation_time) AS incarnations,
       min(creation_time) AS first_created, max(creation_time) AS last_created,
       coalesce(bool_or(deleted = false), false) AS live_now
FROM table_storage WHERE region = 'us'
GROUP BY ALL
HAVING coalesce(bool_or(deleted), false) AND count(DISTINCT creation_time) >= 2
