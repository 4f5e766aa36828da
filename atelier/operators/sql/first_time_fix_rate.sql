WITH ws AS ({{latest_work_order_state}})
, es AS ({{latest_equipment_state}}),
c AS (SELECT * FROM ws WHERE work_order_type = 'Maintenance corrective' AND equipment_id IS NOT NULL AND creation_date IS NOT NULL),
d AS (SELECT a.*, EXISTS (SELECT 1 FROM c b WHERE b.equipment_id = a.equipment_id AND b.creation_date > a.creation_date
                          AND b.creation_date BETWEEN a.completion_date AND a.completion_date + 30) AS reworked
      FROM c a WHERE a.completion_date IS NOT NULL)
SELECT es.equipment_type, count(*) AS completed_corrective,
       CAST(sum(CASE WHEN reworked THEN 0 ELSE 1 END) AS BIGINT) AS fixed_first_time,
       CAST(round(CAST(CAST(CAST(100.0 * sum(CASE WHEN reworked THEN 0 ELSE 1 END) / count(*) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS first_time_fix_pct
FROM d LEFT JOIN es ON es.equipment_id = d.equipment_id GROUP BY es.equipment_type
