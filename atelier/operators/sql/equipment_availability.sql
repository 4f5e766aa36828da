WITH es AS ({{latest_equipment_state}}), ws AS ({{latest_work_order_state}}), di AS ({{dedupe_interventions}}),
d AS (SELECT w.equipment_id, sum(i.duration_hours) AS h FROM di i JOIN ws w ON w.work_order_id = i.work_order_id
      WHERE i.started_at >= TIMESTAMP '2025-01-01 00:00:00' AND i.started_at < TIMESTAMP '2025-07-01 00:00:00' AND i.duration_hours > 0
      GROUP BY w.equipment_id)
SELECT es.equipment_id, coalesce(d.h, 0.0) AS downtime_hours,
       CAST(round(CAST(CAST(CAST(greatest(0.0, 100.0 * (1 - coalesce(d.h, 0.0) / 4344.0)) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS availability_pct
FROM es LEFT JOIN d ON d.equipment_id = es.equipment_id
