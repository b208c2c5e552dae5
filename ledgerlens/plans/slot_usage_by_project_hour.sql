-- Mean and peak slots in use per project and hour, region us, for DuckDB.
WITH runs AS (
  SELECT project_id, job_id, start_time AS s, end_time AS e FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND state = 'DONE' AND start_time < end_time
  QUALIFY row_number() OVER (PARTITION BY project_id, job_id ORDER BY end_time DESC, start_time DESC) = 1
),
segments AS (
  SELECT project_id, h AS hour, total_slot_ms * 1000.0 / (epoch_us(e) - epoch_us(s)) AS slots,
         greatest(epoch_us(s), epoch_us(h)) AS f, least(epoch_us(e), epoch_us(h) + 3600000000) AS t
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h
        FROM runs JOIN job_slots USING (project_id, job_id) WHERE total_slot_ms > 0)
),
instants AS (
  SELECT project_id, hour, moment, sum(delta) AS delta
  FROM (SELECT project_id, hour, f AS moment, slots AS delta FROM segments UNION ALL SELECT project_id, hour, t, -slots FROM segments)
  GROUP BY ALL
),
running AS (SELECT project_id, hour, sum(delta) OVER (PARTITION BY project_id, hour ORDER BY moment) AS in_use FROM instants)
SELECT project_id, hour, avg_slots, peak_slots
FROM (SELECT project_id, hour, sum(slots * (t - f)) / 3.6e9 AS avg_slots FROM segments GROUP BY ALL)
JOIN (SELECT project_id, hour, max(in_use) AS peak_slots FROM running GROUP BY ALL) USING (project_id, hour)
