WITH u AS ({{maintenance_unified}})
SELECT equipment_type, CAST(round(CAST(CAST(CAST(avg(duration_hours) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mttr_hours, count(*) AS intervention_count
FROM u WHERE intervention_id IS NOT NULL AND duration_hours IS NOT NULL
GROUP BY equipment_type ORDER BY mttr_hours DESC, equipment_type NULLS FIRST
