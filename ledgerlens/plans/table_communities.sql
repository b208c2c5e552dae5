-- Connected components of the lineage graph, region us, for DuckDB.
WITH RECURSIVE k AS (
  SELECT * FROM jobs WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
    AND state = 'DONE' AND error_result IS NULL AND destination_table IS NOT NULL
    AND NOT starts_with(destination_table.dataset_id, '_')
),
pairs AS (
  SELECT job_id, creation_time, r.project_id || '.' || r.dataset_id || '.' || r.table_id AS src,
         destination_table.project_id || '.' || destination_table.dataset_id || '.' || destination_table.table_id AS dst
  FROM (SELECT *, unnest(referenced_tables) AS r FROM k)
),
e AS (SELECT DISTINCT src, dst FROM pairs WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
reach(node, other) AS (
  SELECT DISTINCT a, a FROM u
  UNION
  SELECT r.node, u.b FROM reach r JOIN u ON r.other = u.a
)
SELECT node AS "table", min(other) AS community, count(*) AS community_size FROM reach GROUP BY node
