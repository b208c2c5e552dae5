-- Last read and distinct reading jobs per table, region us, for DuckDB.
SELECT r.project_id, r.dataset_id, r.table_id,
       max(j.creation_time) AS last_referenced_at,
       CAST(count(DISTINCT j.job_id) AS BIGINT) AS job_count
FROM (SELECT job_id, creation_time, unnest(referenced_tables) AS r FROM jobs
      WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
        AND job_type = 'QUERY' AND state = 'DONE' AND error_result IS NULL
        AND upper(query) NOT LIKE '%INFORMATION_SCHEMA%') j
GROUP BY ALL
