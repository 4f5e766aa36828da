WITH ws AS ({{latest_work_order_state}})
SELECT work_order_type, count(*) AS order_count, CAST(round(CAST(CAST(CAST(avg(actual_hours - estimated_hours) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean_hours_variance,
       CAST(round(CAST(CAST(CAST(avg(CASE WHEN estimated_hours > 0 THEN 100 * abs(actual_hours - estimated_hours) / estimated_hours END) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean_abs_pct_error
FROM ws WHERE estimated_hours IS NOT NULL AND actual_hours IS NOT NULL GROUP BY work_order_type
