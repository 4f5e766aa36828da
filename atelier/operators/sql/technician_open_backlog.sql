WITH ws AS ({{latest_work_order_state}})
SELECT assigned_technician, count(*) AS open_orders,
       CAST(sum(CASE WHEN planned_date < DATE '2025-07-01' THEN 1 ELSE 0 END) AS BIGINT) AS overdue_orders,
       min(creation_date) AS oldest_open_creation
FROM ws WHERE completion_date IS NULL AND (status IS NULL OR status <> 'Annulé') AND assigned_technician IS NOT NULL
GROUP BY assigned_technician ORDER BY open_orders DESC, assigned_technician
