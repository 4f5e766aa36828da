WITH ws AS ({{latest_work_order_state}})
SELECT work_order_type, count(*) AS orders, CAST(round(CAST(CAST(CAST(avg(completion_date - creation_date) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean_days,
       quantile_cont(CAST(completion_date - creation_date AS DOUBLE), 0.5) AS median_days,
       quantile_cont(CAST(completion_date - creation_date AS DOUBLE), 0.9) AS p90_days
FROM ws WHERE completion_date IS NOT NULL AND creation_date IS NOT NULL AND completion_date >= creation_date
GROUP BY work_order_type
