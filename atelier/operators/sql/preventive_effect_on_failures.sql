WITH ws AS ({{latest_work_order_state}}), es AS ({{latest_equipment_state}}),
services AS (SELECT w.work_order_id, w.equipment_id, w.completion_date AS done, e.equipment_type FROM ws w JOIN es e USING (equipment_id)
             WHERE work_order_type = 'Maintenance préventive' AND w.status = 'Terminé' AND completion_date BETWEEN DATE '2023-01-31' AND DATE '2025-05-31'),
failures AS (SELECT equipment_id, creation_date AS day FROM ws WHERE work_order_type = 'Maintenance corrective' AND creation_date IS NOT NULL),
counted AS (SELECT s.work_order_id, any_value(s.equipment_type) AS equipment_type,
                   count(*) FILTER (f.day BETWEEN s.done - 30 AND s.done - 1) AS before, count(*) FILTER (f.day BETWEEN s.done + 1 AND s.done + 30) AS after
            FROM services s LEFT JOIN failures f USING (equipment_id) GROUP BY s.work_order_id)
SELECT equipment_type, count(*) AS services, CAST(sum(before) AS BIGINT) AS failures_before, CAST(sum(after) AS BIGINT) AS failures_after,
       CASE WHEN sum(before) > 0 THEN 100.0 * (sum(after) - sum(before)) / sum(before) END AS change_pct
FROM counted GROUP BY equipment_type
