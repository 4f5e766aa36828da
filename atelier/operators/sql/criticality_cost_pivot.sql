WITH u AS ({{maintenance_unified}})
SELECT location,
       CAST(round(CAST(CAST(CAST(sum(CASE WHEN criticality = 'Critique' THEN total_cost END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS cost_critique,
       CAST(round(CAST(CAST(CAST(sum(CASE WHEN criticality = 'Important' THEN total_cost END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS cost_important,
       CAST(round(CAST(CAST(CAST(sum(CASE WHEN criticality = 'Standard' THEN total_cost END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS cost_standard,
       CAST(round(CAST(CAST(CAST(sum(CASE WHEN criticality IS NULL OR criticality NOT IN ('Critique', 'Important', 'Standard') THEN total_cost END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS cost_other
FROM u WHERE intervention_id IS NOT NULL AND total_cost IS NOT NULL
GROUP BY location ORDER BY location NULLS FIRST
