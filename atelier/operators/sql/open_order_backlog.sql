WITH ws AS ({{latest_work_order_state}})
SELECT priority, count(*) AS open_orders,
       CAST(sum(CASE WHEN planned_date < DATE '2025-07-01' THEN 1 ELSE 0 END) AS BIGINT) AS overdue_orders,
       CAST(round(CAST(CAST(CAST(avg(DATE '2025-07-01' - creation_date) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean_open_days
FROM ws WHERE completion_date IS NULL AND (status IS NULL OR status <> 'Annulé')
GROUP BY priority ORDER BY priority NULLS FIRST
