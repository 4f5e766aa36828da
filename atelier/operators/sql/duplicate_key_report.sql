SELECT 'equipments' AS table_name, (SELECT count(*) FROM equipments) AS row_count,
       (SELECT count(*) FROM equipments WHERE equipment_id IS NULL) AS null_keys,
       (SELECT count(DISTINCT equipment_id) FROM equipments) AS distinct_keys,
       (SELECT count(*) FROM (SELECT equipment_id FROM equipments WHERE equipment_id IS NOT NULL GROUP BY equipment_id HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM equipments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM equipments)) AS repeated_rows
UNION ALL
SELECT 'work_orders' AS table_name, (SELECT count(*) FROM work_orders) AS row_count,
       (SELECT count(*) FROM work_orders WHERE work_order_id IS NULL) AS null_keys,
       (SELECT count(DISTINCT work_order_id) FROM work_orders) AS distinct_keys,
       (SELECT count(*) FROM (SELECT work_order_id FROM work_orders WHERE work_order_id IS NOT NULL GROUP BY work_order_id HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM work_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM work_orders)) AS repeated_rows
UNION ALL
SELECT 'interventions' AS table_name, (SELECT count(*) FROM interventions) AS row_count,
       (SELECT count(*) FROM interventions WHERE intervention_id IS NULL) AS null_keys,
       (SELECT count(DISTINCT intervention_id) FROM interventions) AS distinct_keys,
       (SELECT count(*) FROM (SELECT intervention_id FROM interventions WHERE intervention_id IS NOT NULL GROUP BY intervention_id HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM interventions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM interventions)) AS repeated_rows
