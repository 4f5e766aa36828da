SELECT 'work_orders_unknown_equipment' AS check_name,
       (SELECT count(*) FROM work_orders w WHERE w.equipment_id IS NULL OR NOT EXISTS (SELECT 1 FROM equipments e WHERE e.equipment_id = w.equipment_id)) AS row_count
UNION ALL SELECT 'interventions_unknown_work_order',
       (SELECT count(*) FROM interventions i WHERE i.work_order_id IS NULL OR NOT EXISTS (SELECT 1 FROM work_orders w WHERE w.work_order_id = i.work_order_id))
UNION ALL SELECT 'equipment_without_work_order',
       (SELECT count(DISTINCT e.equipment_id) FROM equipments e WHERE e.equipment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM work_orders w WHERE w.equipment_id = e.equipment_id))
UNION ALL SELECT 'work_orders_without_intervention',
       (SELECT count(DISTINCT w.work_order_id) FROM work_orders w WHERE w.work_order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM interventions i WHERE i.work_order_id = w.work_order_id))
