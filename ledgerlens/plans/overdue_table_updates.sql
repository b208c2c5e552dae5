-- Live tables whose next update is overdue at 2024-07-01, region us, for DuckDB.
WITH w AS (
  SELECT DISTINCT destination_table AS t, end_time FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND state = 'DONE' AND error_result IS NULL AND NOT starts_with(destination_table.dataset_id, '_')
    AND end_time <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
),
g AS (SELECT t, end_time, epoch_us(end_time) - lag(epoch_us(end_time)) OVER (PARTITION BY t ORDER BY end_time) AS gap FROM w),
s AS (
  SELECT t, count(*) AS write_times, max(end_time) AS last_write_at, quantile_disc(gap, 0.5) AS usual,
         epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch_us(max(end_time)) AS since
  FROM g GROUP BY t
)
SELECT t.project_id, t.dataset_id, t.table_id, write_times, last_write_at, usual / 3.6e9 AS usual_gap_hours, since / 3.6e9 AS open_hours
FROM s WHERE write_times >= 5 AND since > 3 * usual AND EXISTS (
  SELECT 1 FROM table_storage x WHERE x.region = 'us' AND x.deleted = false
    AND x.project_id = t.project_id AND x.table_schema = t.dataset_id AND x.table_name = t.table_id)
