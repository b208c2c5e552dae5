-- Tables with at least 0.5% of all query reads (exact counts), region us, for DuckDB.
WITH r AS (
  SELECT x.project_id || '.' || x.dataset_id || '.' || x.table_id AS table_ref
  FROM (SELECT unnest(referenced_tables) AS x FROM jobs
        WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY')
),
c AS (SELECT table_ref, count(*) AS est_reads FROM r WHERE table_ref IS NOT NULL GROUP BY ALL)
SELECT table_ref, est_reads, CAST(sum(est_reads) OVER () AS BIGINT) AS total_reads FROM c
QUALIFY est_reads >= 0.005 * sum(est_reads) OVER ()
