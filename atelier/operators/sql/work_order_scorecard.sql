WITH o AS (SELECT *, status = 'Terminé' AND completion_date IS NOT NULL AS done FROM ({{latest_work_order_state}})
           WHERE equipment_id IN (SELECT equipment_id FROM ({{latest_equipment_state}}))),
labelled AS (SELECT 'all' AS dimension, NULL AS label, * FROM o
             UNION ALL SELECT 'priority', priority, * FROM o UNION ALL SELECT 'assigned_technician', assigned_technician, * FROM o
             UNION ALL SELECT 'work_order_type', work_order_type, * FROM o UNION ALL SELECT 'equipment_id', equipment_id, * FROM o),
counts AS (SELECT dimension, label, count(*) AS orders, count(*) FILTER (done) AS completed,
                  count(*) FILTER (done AND NOT coalesce(completion_date > planned_date, false)) AS on_time,
                  count(*) FILTER (work_order_type = 'Maintenance préventive') AS preventive,
                  count(*) FILTER (work_order_type = 'Maintenance corrective') AS corrective
           FROM labelled GROUP BY dimension, label)
SELECT dimension, label, orders, completed, on_time,
       CASE WHEN completed > 0 THEN CAST(round(CAST(CAST(100.0 * on_time / completed AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END,
       preventive, corrective,
       CASE WHEN preventive + corrective > 0 THEN CAST(round(CAST(CAST(100.0 * preventive / (preventive + corrective) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END
FROM counts
