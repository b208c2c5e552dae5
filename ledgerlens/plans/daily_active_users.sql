-- Distinct users, service accounts and people per project and day, region us, for DuckDB.
WITH k AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
),
u AS (
  SELECT *, suffix(lower(string_split(user_email, '@')[-1]), '.iam.example.com') AS svc FROM k
)
SELECT project_id, creation_date, count(*) AS jobs, count(DISTINCT user_email) AS users,
       count(DISTINCT user_email) FILTER (WHERE svc) AS service_accounts,
       count(DISTINCT user_email) FILTER (WHERE NOT svc) AS humans,
       count(*) FILTER (WHERE user_email IS NULL) AS null_user_jobs
FROM u GROUP BY ALL
