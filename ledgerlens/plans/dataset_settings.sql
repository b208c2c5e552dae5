-- Typed settings per dataset from option literals, for DuckDB.
WITH p AS (
  SELECT catalog_name AS project_id, schema_name AS dataset_id, max(region) AS region,
         max(option_value) FILTER (WHERE option_name = 'storage_billing_model') AS billing,
         max(option_value) FILTER (WHERE option_name = 'default_table_expiration_days') AS expiration,
         max(option_value) FILTER (WHERE option_name = 'max_time_travel_hours') AS time_travel,
         max(option_value) FILTER (WHERE option_name = 'description') AS description_text,
         max(option_value) FILTER (WHERE option_name = 'labels') AS labels_text,
         max(option_value) FILTER (WHERE option_name = 'case_insensitive') AS case_text
  FROM dataset_options GROUP BY ALL
)
SELECT project_id, dataset_id, region, coalesce(upper(trim(billing)), 'LOGICAL') AS billing_model,
       CAST(expiration AS DOUBLE) AS expiration_days, CAST(CAST(time_travel AS DOUBLE) AS BIGINT) AS time_travel_hours,
       replace(replace(CASE WHEN regexp_matches(description_text, '^".*"$', 's')
                            THEN regexp_extract(description_text, '^"(.*)"$', 1, 's') ELSE description_text END,
                       '\"', '"'), '\n', chr(10)) AS description,
       CASE WHEN regexp_matches(labels_text, 'STRUCT\("team",\s*"([^"]*)"\)')
            THEN regexp_extract(labels_text, 'STRUCT\("team",\s*"([^"]*)"\)', 1) END AS team,
       coalesce(lower(trim(case_text)) = 'true', false) AS case_insensitive
FROM p
