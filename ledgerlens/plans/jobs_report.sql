-- Per-job report for region us, written for DuckDB over the raw tables.
WITH kept AS (
  SELECT * FROM jobs
  WHERE region = 'us' AND creation_time > TIMESTAMPTZ '1990-01-01 00:00:00+00'
),
recurrence AS (
  SELECT query AS recurring_text, count(DISTINCT job_id) AS recurrence_count
  FROM kept GROUP BY query
)
SELECT
  project_id,
  user_email,
  split_part(user_email, '@', 1) AS user_name,
  job_id,
  destination_table.dataset_id AS destination_table_dataset_id,
  destination_table.table_id AS destination_table_id,
  creation_time,
  CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS creation_date,
  job_type,
  statement_type,
  priority,
  query,
  state,
  cache_hit,
  error_result.reason AS error_reason,
  error_result IS NOT NULL AS error,
  total_bytes_processed,
  total_bytes_billed,
  total_bytes_processed / 1073741824.0 AS gb_processed,
  total_bytes_billed / 1073741824.0 AS gb_billed,
  total_bytes_billed / 1099511627776.0 * 6.25 AS est_cost_usd,
  coalesce(array_to_string(list_transform(
    list_sort(list_filter(labels, lambda p: p.key IS NOT NULL AND p.value IS NOT NULL)),
    lambda p: p.key || '=' || p.value), ', '), '') AS parsed_labels,
  date_sub('second', start_time, end_time) AS duration_seconds,
  CAST(recurrence_count AS BIGINT) AS recurrence_count,
  'https://console.example.com/warehouse?project=' || project_id || '&j=bq:US:' || job_id
    || '&page=jobresults' AS job_link,
  query_info.query_hashes.normalized_literals AS query_hash
FROM kept
LEFT JOIN recurrence ON kept.query IS NOT DISTINCT FROM recurrence.recurring_text
