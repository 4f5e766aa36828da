WITH orders AS (SELECT * FROM ({{latest_work_order_state}}) WHERE work_order_type = 'Maintenance préventive' AND equipment_id IS NOT NULL),
served AS (SELECT DISTINCT equipment_id, completion_date AS day FROM orders WHERE status = 'Terminé' AND completion_date IS NOT NULL),
gaps AS (SELECT equipment_id, day, day - lag(day) OVER (PARTITION BY equipment_id ORDER BY day) AS gap FROM served),
usual AS (SELECT equipment_id, max(day) AS last_service, CAST(median(gap) AS DOUBLE) AS interval_days FROM gaps GROUP BY equipment_id HAVING count(*) > 1)
SELECT equipment_id, last_service, interval_days, last_service + CAST(ceil(interval_days) AS INTEGER) AS next_due,
       DATE '2025-07-01' - (last_service + CAST(ceil(interval_days) AS INTEGER)) AS days_overdue,
       equipment_id IN (SELECT equipment_id FROM orders WHERE completion_date IS NULL AND (status IS NULL OR status <> 'Annulé')) AS has_open_order
FROM usual
