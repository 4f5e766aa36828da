WITH u AS ({{maintenance_unified}})
SELECT count(DISTINCT equipment_id) AS equipment_count, count(DISTINCT work_order_id) AS work_order_count,
       count(DISTINCT intervention_id) AS intervention_count,
       CAST(round(CAST(CAST(CAST(100.0::DOUBLE * (sum(CASE WHEN status = 'Terminé' AND NOT is_delayed THEN 1 ELSE 0 END)) / NULLIF(sum(CASE WHEN status = 'Terminé' THEN 1 ELSE 0 END), 0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS on_time_pct,
       CAST(round(CAST(CAST(CAST(avg(duration_hours) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mttr_hours, CAST(round(CAST(CAST(CAST(sum(total_cost) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS total_cost, CAST(round(CAST(CAST(CAST(avg(total_cost) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean_cost,
       CAST(round(CAST(CAST(CAST(100.0::DOUBLE * (sum(CASE WHEN work_order_type = 'Maintenance préventive' THEN 1 ELSE 0 END)) / NULLIF(sum(CASE WHEN work_order_type IN ('Maintenance préventive', 'Maintenance corrective') THEN 1 ELSE 0 END), 0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS preventive_pct
FROM u
