WITH u AS ({{maintenance_unified}})
SELECT CAST(round(CAST(CAST(CAST(sum(total_cost) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS total_cost, CAST(round(CAST(CAST(CAST(avg(total_cost) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean_cost,
       count(*) AS intervention_count,
       CAST(round(CAST(CAST(CAST(sum(total_cost) / NULLIF(count(DISTINCT equipment_id), 0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS cost_per_equipment
FROM u WHERE intervention_id IS NOT NULL AND total_cost IS NOT NULL
