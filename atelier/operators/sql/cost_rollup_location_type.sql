WITH u AS ({{maintenance_unified}})
, k AS (SELECT * FROM u WHERE intervention_id IS NOT NULL AND total_cost IS NOT NULL)
SELECT 'location_type' AS level, location, equipment_type, CAST(round(CAST(CAST(CAST(sum(total_cost) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS total_cost, count(*) AS intervention_count
FROM k GROUP BY location, equipment_type
UNION ALL
SELECT 'location', location, NULL, CAST(round(CAST(CAST(CAST(sum(total_cost) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE), count(*) FROM k GROUP BY location
UNION ALL
SELECT 'all', NULL, NULL, CAST(round(CAST(CAST(CAST(sum(total_cost) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE), count(*) FROM k
