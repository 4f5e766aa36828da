SELECT entity, file_name, size_bytes FROM (SELECT CASE WHEN position('/' IN file_name) = 0 AND ends_with(file_name, '.csv') THEN
  CASE WHEN starts_with(file_name, 'equipments') THEN 'equipments' WHEN starts_with(file_name, 'work_orders') THEN 'work_orders'
       WHEN starts_with(file_name, 'interventions') THEN 'interventions' END END AS entity, * FROM landing_files) WHERE entity IS NOT NULL ORDER BY entity, file_name
