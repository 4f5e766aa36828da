WITH r AS (SELECT CASE WHEN position('/' IN file_name) = 0 AND ends_with(file_name, '.csv') THEN
  CASE WHEN starts_with(file_name, 'equipments') THEN 'equipments' WHEN starts_with(file_name, 'work_orders') THEN 'work_orders'
       WHEN starts_with(file_name, 'interventions') THEN 'interventions' END END AS entity, file_name, body FROM landing_files),
h AS (SELECT entity, file_name, body,
             regexp_replace(regexp_replace(string_split(body, chr(10))[1], chr(13) || '$', ''), '^' || chr(65279), '') AS header,
             CASE WHEN ends_with(body, chr(10)) THEN len(string_split(body, chr(10))) - 1 ELSE len(string_split(body, chr(10))) END AS pieces
      FROM r WHERE entity IS NOT NULL)
SELECT entity, file_name, starts_with(body, chr(65279)) AS has_bom,
       CASE WHEN body = '' THEN false ELSE header = CASE entity
         WHEN 'equipments' THEN 'equipment_id,equipment_name,equipment_type,location,manufacturer,model,serial_number,installation_date,criticality,status'
         WHEN 'work_orders' THEN 'work_order_id,equipment_id,work_order_type,status,priority,creation_date,planned_date,completion_date,assigned_technician,estimated_hours,actual_hours'
         ELSE 'intervention_id,work_order_id,intervention_type,started_at,duration_hours,parts_cost,labor_cost' END END AS header_ok,
       CAST(CASE WHEN body = '' THEN 0 ELSE len(string_split(header, ',')) END AS INTEGER) AS field_count,
       CAST(CASE WHEN body = '' THEN 0 ELSE greatest(pieces - 1, 0) END AS BIGINT) AS data_lines
FROM h
