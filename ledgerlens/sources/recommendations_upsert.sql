-- Current recommendations from one export: latest update, then most final state, for DuckDB.
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY recommendation_id ORDER BY last_updated_time DESC,
            list_position(['ACTIVE', 'CLAIMED', 'DISMISSED', 'FAILED', 'SUCCEEDED'], state) DESC NULLS LAST) AS rn
  FROM recommendations
)
SELECT recommendation_id, project_id, subtype, state, last_updated_time, priority,
       CAST(len(target_resources) AS BIGINT) AS targets
FROM o WHERE rn = 1
