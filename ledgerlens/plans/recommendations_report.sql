-- Active recommendations of region us, flattened, for DuckDB.
SELECT
  project_id, description, target_resources,
  primary_impact.category AS primary_category,
  CASE WHEN json_valid(additional_details) THEN
    CASE WHEN json_type(additional_details, '$.overview') = 'VARCHAR'
         THEN additional_details ->> '$.overview'
         ELSE CAST(json_extract(additional_details, '$.overview') AS VARCHAR) END
  END AS overview,
  state, priority
FROM recommendations
WHERE region = 'us' AND state = 'ACTIVE'
