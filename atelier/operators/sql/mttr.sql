WITH u AS ({{maintenance_unified}})
SELECT CAST(round(CAST(CAST(CAST(avg(duration_hours) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mttr_hours, CAST(round(CAST(CAST(CAST(avg(duration_hours) / 24 AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mttr_days,
       count(*) AS intervention_count
FROM u WHERE intervention_id IS NOT NULL AND duration_hours IS NOT NULL
