-- Tables whose latest write failed and those built from them, region us, for DuckDB.
WITH RECURSIVE k AS (
  SELECT *, destination_table.project_id || '.' || destination_table.dataset_id || '.' || destination_table.table_id AS dst
  FROM jobs WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND state = 'DONE' AND NOT starts_with(destination_table.dataset_id, '_')
),
latest AS (SELECT dst, max(creation_time) AS t FROM k WHERE dst IS NOT NULL GROUP BY dst),
broken AS (
  SELECT dst AS source, t AS failed_at FROM k JOIN latest USING (dst) WHERE creation_time = t
  GROUP BY ALL HAVING bool_and(error_result IS NOT NULL)
),
edges AS (
  SELECT DISTINCT r.project_id || '.' || r.dataset_id || '.' || r.table_id AS src, dst
  FROM (SELECT dst, unnest(referenced_tables) AS r FROM k WHERE error_result IS NULL) WHERE src <> dst
),
paths(node, source, hops) AS (
  SELECT source, source, 0 FROM broken
  UNION
  SELECT dst, source, hops + 1 FROM paths JOIN edges ON node = src WHERE hops < 60
),
nearest AS (SELECT node, hops, min(source) AS source FROM paths GROUP BY node, hops
            QUALIFY row_number() OVER (PARTITION BY node ORDER BY hops) = 1)
SELECT node AS "table", hops = 0 AS broken, CAST(hops AS BIGINT) AS hops, source AS nearest_broken, failed_at
FROM nearest JOIN broken USING (source)
