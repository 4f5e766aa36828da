WITH ws AS ({{latest_work_order_state}})
, c AS (SELECT * FROM ws WHERE work_order_type = 'Maintenance corrective' AND equipment_id IS NOT NULL AND creation_date IS NOT NULL),
p AS (SELECT b.work_order_id, b.equipment_id, a.work_order_id AS previous_work_order_id,
             CAST(b.creation_date - a.completion_date AS INTEGER) AS days_since_previous,
             row_number() OVER (PARTITION BY b.work_order_id ORDER BY a.completion_date DESC, a.work_order_id DESC) AS rn
      FROM c b JOIN c a ON a.equipment_id = b.equipment_id AND a.creation_date < b.creation_date
       AND a.completion_date BETWEEN b.creation_date - 30 AND b.creation_date)
SELECT work_order_id, equipment_id, previous_work_order_id, days_since_previous FROM p WHERE rn = 1
