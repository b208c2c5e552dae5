-- Bytes billed per query of each target table, 30 days before and after its recommendation, region us, for DuckDB.
WITH targets AS (
  SELECT DISTINCT recommendation_id, subtype, last_updated_time AS t,
         split_part(r, '/', 5) AS p, split_part(r, '/', 7) AS d, split_part(r, '/', 9) AS n
  FROM (SELECT *, unnest(target_resources) AS r FROM recommendations WHERE region = 'us' AND state = 'SUCCEEDED')
  WHERE regexp_full_match(r, '//[^/]+/projects/[^/]+/datasets/[^/]+/tables/[^/]+')
),
reads AS (
  SELECT project_id, job_id, creation_time, total_bytes_billed, unnest(list_distinct(referenced_tables)) AS ref FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY' AND state = 'DONE' AND error_result IS NULL AND cache_hit = false
    AND total_bytes_billed IS NOT NULL
),
per_job AS (
  SELECT recommendation_id, p, d, n, creation_time < t AS before, project_id, job_id, max(total_bytes_billed) AS billed
  FROM targets JOIN reads ON ref.project_id = p AND ref.dataset_id = d AND ref.table_id = n
    AND creation_time >= t - INTERVAL 30 DAY AND creation_time < t + INTERVAL 30 DAY
  GROUP BY ALL
),
means AS (
  SELECT recommendation_id, p, d, n, count(*) FILTER (before) AS b, count(*) FILTER (NOT before) AS a,
         avg(billed) FILTER (before) AS mb, avg(billed) FILTER (NOT before) AS ma
  FROM per_job GROUP BY ALL
)
SELECT recommendation_id, subtype, p AS target_project, d AS target_dataset, n AS target_table,
       coalesce(b, 0) AS before_jobs, coalesce(a, 0) AS after_jobs, mb AS before_mean_bytes, ma AS after_mean_bytes,
       CASE WHEN mb <> 0 THEN 100 * (ma - mb) / mb END AS change_pct
FROM targets LEFT JOIN means USING (recommendation_id, p, d, n)
