-- Monthly query cost per project on demand and by slot hours, region us, for DuckDB.
WITH q AS (
  SELECT project_id, job_id, creation_time, total_bytes_billed AS b FROM jobs WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY' AND state = 'DONE'
  QUALIFY row_number() OVER (PARTITION BY project_id, job_id ORDER BY creation_time DESC, total_bytes_billed DESC NULLS LAST) = 1
),
m AS (
  SELECT project_id, CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS jobs,
         count(*) FILTER (total_slot_ms IS NULL) AS unmeasured_jobs,
         coalesce(sum(b) FILTER (total_slot_ms IS NOT NULL), 0) / 1099511627776.0 * 6.25 AS on_demand_usd,
         coalesce(sum(total_slot_ms), 0) / 3600000.0 AS slot_hours
  FROM q LEFT JOIN job_slots USING (project_id, job_id) GROUP BY ALL
)
SELECT *, slot_hours * 0.06 AS capacity_usd, slot_hours * 0.06 < on_demand_usd AS capacity_cheaper FROM m
