-- Refreshes that no query read before the next one, region us, for DuckDB.
WITH k AS (
  SELECT * FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND state = 'DONE' AND error_result IS NULL
),
refreshes AS (
  SELECT destination_table AS t, end_time, coalesce(sum(total_bytes_billed) FILTER (WHERE job_type = 'QUERY'), 0) / 1099511627776.0 * 6.25 AS usd
  FROM (SELECT DISTINCT * FROM k)
  WHERE end_time IS NOT NULL AND NOT starts_with(destination_table.dataset_id, '_')
    AND destination_table.project_id IS NOT NULL AND destination_table.table_id IS NOT NULL
  GROUP BY ALL
),
spans AS (SELECT *, lead(end_time) OVER (PARTITION BY t ORDER BY end_time) AS next_end FROM refreshes),
reads AS (
  SELECT DISTINCT r AS t, creation_time
  FROM (SELECT unnest(referenced_tables) AS r, destination_table, creation_time FROM k
        WHERE job_type = 'QUERY' AND upper(query) NOT LIKE '%INFORMATION_SCHEMA%')
  WHERE r IS DISTINCT FROM destination_table
),
latest AS (  -- the last read before the next refresh
  SELECT s.t, s.end_time, s.usd, r.creation_time >= s.end_time AS used
  FROM (SELECT * FROM spans WHERE next_end IS NOT NULL) s ASOF LEFT JOIN reads r ON s.t = r.t AND s.next_end > r.creation_time
)
SELECT t.project_id AS project_id, t.dataset_id AS dataset_id, t.table_id AS table_id, count(*) AS refreshes,
       count(*) FILTER (WHERE used IS NOT TRUE) AS unused_refreshes, sum(usd) AS refresh_cost_usd,
       sum(usd) FILTER (WHERE used IS NOT TRUE) AS unused_cost_usd
FROM latest GROUP BY t HAVING count(*) FILTER (WHERE used IS NOT TRUE) > 0
