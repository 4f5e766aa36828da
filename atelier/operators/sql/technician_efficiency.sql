WITH u AS ({{maintenance_unified}})
SELECT assigned_technician, CAST(round(CAST(CAST(CAST(avg(total_cost / duration_hours) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS cost_per_hour, count(*) AS intervention_count
FROM u WHERE intervention_id IS NOT NULL AND total_cost IS NOT NULL AND assigned_technician IS NOT NULL AND duration_hours > 0
GROUP BY assigned_technician ORDER BY cost_per_hour, assigned_technician
