-- Daily data-problem counts of the job log, region us, for DuckDB.
WITH r AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date FROM jobs WHERE region = 'us'
),
d AS (
  SELECT creation_date, count(*) AS rows,
         count(*) FILTER (WHERE creation_time < TIMESTAMPTZ '1990-01-01 00:00:00+00') AS epoch_rows,
         count(*) FILTER (WHERE user_email IS NULL) AS null_user,
         count(*) FILTER (WHERE state <> 'DONE') AS unfinished,
         count(*) FILTER (WHERE job_type = 'QUERY' AND query_info.query_hashes.normalized_literals IS NULL) AS null_hash_queries,
         count(*) FILTER (WHERE CAST(end_time AT TIME ZONE 'UTC' AS DATE) > creation_date) AS late_rows
  FROM r GROUP BY ALL
),
u AS (SELECT creation_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM r) GROUP BY ALL),
s AS (
  SELECT creation_date, count(*) AS superseded
  FROM (SELECT DISTINCT * FROM r WHERE state <> 'DONE') u
  WHERE EXISTS (SELECT 1 FROM r f WHERE f.state = 'DONE' AND f.project_id = u.project_id AND f.job_id = u.job_id)
  GROUP BY ALL
)
SELECT d.creation_date, rows, rows - distinct_rows AS exact_repeats, epoch_rows, null_user, unfinished,
       CAST(coalesce(superseded, 0) AS BIGINT) AS superseded, null_hash_queries, late_rows
FROM d JOIN u USING (creation_date) LEFT JOIN s USING (creation_date)
