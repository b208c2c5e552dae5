-- Recommendation counts and projected savings, region us, for DuckDB.
SELECT project_id, subtype, state, primary_impact.category AS category,
       CAST(count(*) AS BIGINT) AS recommendations,
       sum(primary_impact.cost_projection.cost) AS projected_cost,
       CAST(sum(coalesce(len(target_resources), 0)) AS BIGINT) AS targets
FROM recommendations
WHERE region = 'us'
GROUP BY ALL
