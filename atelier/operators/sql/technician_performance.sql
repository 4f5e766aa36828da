WITH u AS ({{maintenance_unified}})
SELECT assigned_technician, count(DISTINCT work_order_id) AS orders_handled,
       CAST(round(round(CAST(CAST(CAST(sum(CASE WHEN NOT is_delayed THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS VARCHAR) AS DECIMAL(38,18)), 5) * 100, 2) AS DOUBLE) AS on_time_pct,
       CAST(round(CAST(CAST(CAST(avg(duration_hours) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean_duration_hours,
       CAST(round(CAST(CAST(CAST(sum(total_cost) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS total_cost
FROM u WHERE status = 'Terminé' AND assigned_technician IS NOT NULL
GROUP BY assigned_technician ORDER BY orders_handled DESC, assigned_technician
