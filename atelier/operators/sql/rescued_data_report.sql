SELECT 'equipments' AS table_name, k AS column_name, count(*) AS row_count FROM (SELECT unnest(json_keys(_rescued_data)) AS k FROM equipments WHERE _rescued_data IS NOT NULL) GROUP BY k
UNION ALL
SELECT 'work_orders' AS table_name, k AS column_name, count(*) AS row_count FROM (SELECT unnest(json_keys(_rescued_data)) AS k FROM work_orders WHERE _rescued_data IS NOT NULL) GROUP BY k
UNION ALL
SELECT 'interventions' AS table_name, k AS column_name, count(*) AS row_count FROM (SELECT unnest(json_keys(_rescued_data)) AS k FROM interventions WHERE _rescued_data IS NOT NULL) GROUP BY k
