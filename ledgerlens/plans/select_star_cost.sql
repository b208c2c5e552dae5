-- Cost of queries that select all columns, per table, region us, for DuckDB.
WITH star AS (
  SELECT unnest(list_distinct(referenced_tables)) AS ref, coalesce(total_bytes_billed, 0) AS b FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00' AND job_type = 'QUERY' AND state = 'DONE' AND error_result IS NULL
    AND regexp_matches(
      regexp_replace(regexp_replace(query, '(''(?:[^''\\]|\\(?s:.))*(?:''|\\?\z)|"(?:[^"\\]|\\(?s:.))*(?:"|\\?\z)|`(?:[^`\\]|\\(?s:.))*(?:`|\\?\z))|(?:--|#)[^\n]*|/\*(?s:.*?)(?:\*/|\z)', '\1 ', 'g'), '''(?:[^''\\]|\\(?s:.))*(?:''|\\?\z)|"(?:[^"\\]|\\(?s:.))*(?:"|\\?\z)|`(?:[^`\\]|\\(?s:.))*(?:`|\\?\z)', '?', 'g'),
      '(?i)(?:^|[^\p{L}\p{N}_])select(?:\s+(?:all|distinct))?\s*\*')
)
SELECT ref.project_id, ref.dataset_id, ref.table_id, count(*) AS jobs, CAST(sum(b) AS BIGINT) AS bytes_billed,
       sum(b) / 1099511627776.0 * 6.25 AS est_cost_usd
FROM star WHERE ref.project_id IS NOT NULL AND ref.dataset_id IS NOT NULL AND ref.table_id IS NOT NULL GROUP BY ALL
