SELECT 'equipments' AS table_name, (SELECT count(*) FROM equipments) AS row_count, 13 AS column_count
UNION ALL SELECT 'work_orders', (SELECT count(*) FROM work_orders), 14
UNION ALL SELECT 'interventions', (SELECT count(*) FROM interventions), 10
