WITH ws AS ({{latest_work_order_state}})
, f AS (SELECT * FROM ws WHERE work_order_type = 'Maintenance corrective' AND equipment_id IS NOT NULL AND creation_date IS NOT NULL),
s AS (SELECT equipment_id, creation_date - lag(creation_date) OVER (PARTITION BY equipment_id ORDER BY creation_date) AS gap FROM f)
SELECT equipment_id, count(*) AS corrective_orders,
       CAST(round(CAST(avg(gap) AS DECIMAL(38,10)), 2) AS DOUBLE) AS mtbf_days,
       (SELECT min(creation_date) FROM f f2 WHERE f2.equipment_id = s.equipment_id) AS first_failure,
       (SELECT max(creation_date) FROM f f2 WHERE f2.equipment_id = s.equipment_id) AS last_failure
FROM s GROUP BY equipment_id HAVING count(*) >= 2
