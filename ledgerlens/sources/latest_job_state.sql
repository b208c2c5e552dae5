-- Current state per job, chosen by state rank then latest times and bytes, for DuckDB.
WITH d AS (SELECT DISTINCT * FROM jobs),
r AS (
  SELECT *, CASE WHEN state = 'DONE' THEN 4 WHEN state = 'RUNNING' THEN 3 WHEN state = 'PENDING' THEN 2
                 WHEN state IS NOT NULL THEN 1 ELSE 0 END AS rank
  FROM d
),
o AS (
  SELECT *, count(*) OVER (PARTITION BY project_id, job_id) AS n_snapshots,
         row_number() OVER (PARTITION BY project_id, job_id ORDER BY rank DESC, end_time DESC NULLS LAST,
                            start_time DESC NULLS LAST, total_bytes_billed DESC NULLS LAST,
                            creation_time DESC NULLS LAST) AS rn
  FROM r
)
SELECT project_id, job_id, state, creation_time, end_time, total_bytes_billed, n_snapshots FROM o WHERE rn = 1
