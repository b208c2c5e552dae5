-- Distinct valid job log rows with their UTC day, for DuckDB.
SELECT DISTINCT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date
FROM jobs
WHERE job_id IS NOT NULL AND project_id IS NOT NULL AND region IS NOT NULL
  AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
