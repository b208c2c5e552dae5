-- Peak and mean running jobs per project and hour, repeats once, region us, for DuckDB.
WITH d AS (
  SELECT DISTINCT * FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
),
runs AS (SELECT project_id, start_time, end_time FROM d WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time),
seg AS (
  SELECT project_id, start_time, end_time, hour,
         greatest(start_time, hour) AS seg_start, least(end_time, hour + INTERVAL 1 HOUR) AS seg_end,
         end_time < hour + INTERVAL 1 HOUR AS ends_inside
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', start_time),
                                         date_trunc('hour', end_time - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour
        FROM runs WHERE end_time > start_time)
),
ev AS (
  SELECT project_id, hour, seg_start AS t, 1 AS delta FROM seg
  UNION ALL
  SELECT project_id, hour, seg_end AS t, -1 AS delta FROM seg WHERE ends_inside
),
sw AS (
  SELECT project_id, hour, sum(delta) OVER (PARTITION BY project_id, hour ORDER BY t, delta
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM ev
),
peaks AS (SELECT project_id, hour, CAST(max(running) AS BIGINT) AS peak_running FROM sw GROUP BY ALL),
mean AS (
  SELECT project_id, hour, sum(epoch_us(seg_end) - epoch_us(seg_start)) / 3.6e9 AS avg_running FROM seg GROUP BY ALL
),
started AS (SELECT project_id, date_trunc('hour', start_time) AS hour, count(*) AS jobs_started FROM runs GROUP BY ALL)
SELECT p.project_id, p.hour, peak_running, avg_running, CAST(coalesce(jobs_started, 0) AS BIGINT) AS jobs_started
FROM peaks p JOIN mean m ON m.project_id = p.project_id AND m.hour = p.hour
LEFT JOIN started s ON s.project_id = p.project_id AND s.hour = p.hour
