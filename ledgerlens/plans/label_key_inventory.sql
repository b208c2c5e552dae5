-- Label keys in use with pair, job and value counts, region us, for DuckDB.
WITH k AS (
  SELECT *, CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
         CAST(date_trunc('month', creation_time AT TIME ZONE 'UTC') AS DATE) AS month
  FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
),
n AS (SELECT row_number() OVER () AS rid, project_id, labels FROM k),
p AS (SELECT rid, project_id, unnest(labels) AS pair FROM n)
SELECT pair.key AS label_key, count(*) AS pairs, count(DISTINCT rid) AS jobs,
       count(DISTINCT project_id) AS projects, count(DISTINCT pair.value) AS "values",
       count(*) FILTER (WHERE pair.value IS NULL OR pair.value = '') AS empty_or_null
FROM p GROUP BY ALL
