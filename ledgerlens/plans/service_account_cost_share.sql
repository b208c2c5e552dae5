-- Monthly query cost split by service accounts, people and no user, region us, for DuckDB.
WITH q AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month,
         coalesce(total_bytes_billed, 0) AS billed
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY'
),
k AS (
  SELECT project_id, month, billed,
         CASE WHEN user_email IS NULL THEN 'none'
              WHEN suffix(lower(string_split(user_email, '@')[-1]), '.iam.example.com') THEN 'service'
              ELSE 'human' END AS kind
  FROM q
)
SELECT project_id, month,
       sum(CASE WHEN kind = 'service' THEN billed ELSE 0 END) / 1099511627776.0 * 6.25 AS service_cost_usd,
       sum(CASE WHEN kind = 'human' THEN billed ELSE 0 END) / 1099511627776.0 * 6.25 AS human_cost_usd,
       sum(CASE WHEN kind = 'none' THEN billed ELSE 0 END) / 1099511627776.0 * 6.25 AS no_user_cost_usd,
       CASE WHEN sum(billed) <> 0 THEN sum(CASE WHEN kind = 'service' THEN billed ELSE 0 END) / sum(billed) END AS service_share
FROM k GROUP BY ALL
