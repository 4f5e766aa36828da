WITH u AS ({{maintenance_unified}})
SELECT criticality, CAST(round(CAST(CAST(CAST(sum(total_cost) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS total_cost, CAST(round(CAST(CAST(CAST(avg(total_cost) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean_cost,
       count(*) AS intervention_count
FROM u WHERE intervention_id IS NOT NULL AND total_cost IS NOT NULL
GROUP BY criticality ORDER BY total_cost DESC, criticality NULLS FIRST
