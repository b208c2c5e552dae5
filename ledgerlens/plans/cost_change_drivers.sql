-- Monthly change of each project's query cost by cause, region us, for DuckDB.
WITH s AS (
  SELECT project_id, CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month,
         query_info.query_hashes.normalized_literals AS shape, count(*) AS n, sum(coalesce(total_bytes_billed, 0)) AS b
  FROM jobs WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY'
  GROUP BY ALL
),
months AS (
  SELECT DISTINCT x.project_id, x.month FROM s x JOIN s y ON x.project_id = y.project_id AND y.month = x.month - INTERVAL 1 MONTH
),
j AS (
  SELECT m.project_id, m.month, coalesce(a.shape, z.shape) AS shape, coalesce(a.n, 0) AS n1, coalesce(z.n, 0) AS n0,
         coalesce(a.b, 0) AS b1, coalesce(z.b, 0) AS b0,
         coalesce(a.b, 0) / 1099511627776.0 * 6.25 AS c1, coalesce(z.b, 0) / 1099511627776.0 * 6.25 AS c0
  FROM months m JOIN (SELECT DISTINCT project_id, shape FROM s) p ON p.project_id = m.project_id
  LEFT JOIN s a ON a.project_id = m.project_id AND a.month = m.month AND a.shape IS NOT DISTINCT FROM p.shape
  LEFT JOIN s z ON z.project_id = m.project_id AND z.month = m.month - INTERVAL 1 MONTH AND z.shape IS NOT DISTINCT FROM p.shape
  WHERE a.n IS NOT NULL OR z.n IS NOT NULL
)
SELECT project_id, month, sum(c1 - c0) AS change_usd,
       coalesce(sum(c1) FILTER (WHERE n0 = 0), 0) AS new_usd, coalesce(-sum(c0) FILTER (WHERE n1 = 0), 0) AS stopped_usd,
       coalesce(sum((n1 - n0) * c0 / n0) FILTER (WHERE n0 > 0 AND n1 > 0), 0) AS runs_usd,
       coalesce(sum(c1 - n1 * c0 / n0) FILTER (WHERE n0 > 0 AND n1 > 0), 0) AS per_run_usd,
       first(shape ORDER BY abs(b1 - b0) DESC, shape) FILTER (WHERE shape IS NOT NULL) AS top_hash
FROM j GROUP BY project_id, month
