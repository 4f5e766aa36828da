SELECT 'equipments' AS table_name, equipment_id AS record_id, _source_file AS source_file, 'null_key' AS rule FROM equipments WHERE coalesce(equipment_id IS NULL, false)
UNION ALL
SELECT 'equipments' AS table_name, equipment_id AS record_id, _source_file AS source_file, 'rescued_value' AS rule FROM equipments WHERE coalesce(_rescued_data IS NOT NULL, false)
UNION ALL
SELECT 'equipments' AS table_name, equipment_id AS record_id, _source_file AS source_file, 'future_installation' AS rule FROM equipments WHERE coalesce(installation_date > CAST(_ingested_at AS DATE), false)
UNION ALL
SELECT 'work_orders' AS table_name, work_order_id AS record_id, _source_file AS source_file, 'null_key' AS rule FROM work_orders WHERE coalesce(work_order_id IS NULL, false)
UNION ALL
SELECT 'work_orders' AS table_name, work_order_id AS record_id, _source_file AS source_file, 'rescued_value' AS rule FROM work_orders WHERE coalesce(_rescued_data IS NOT NULL, false)
UNION ALL
SELECT 'work_orders' AS table_name, work_order_id AS record_id, _source_file AS source_file, 'completion_before_creation' AS rule FROM work_orders WHERE coalesce(completion_date < creation_date, false)
UNION ALL
SELECT 'work_orders' AS table_name, work_order_id AS record_id, _source_file AS source_file, 'planned_before_creation' AS rule FROM work_orders WHERE coalesce(planned_date < creation_date, false)
UNION ALL
SELECT 'work_orders' AS table_name, work_order_id AS record_id, _source_file AS source_file, 'negative_hours' AS rule FROM work_orders WHERE coalesce(estimated_hours < 0 OR actual_hours < 0, false)
UNION ALL
SELECT 'interventions' AS table_name, intervention_id AS record_id, _source_file AS source_file, 'null_key' AS rule FROM interventions WHERE coalesce(intervention_id IS NULL, false)
UNION ALL
SELECT 'interventions' AS table_name, intervention_id AS record_id, _source_file AS source_file, 'rescued_value' AS rule FROM interventions WHERE coalesce(_rescued_data IS NOT NULL, false)
UNION ALL
SELECT 'interventions' AS table_name, intervention_id AS record_id, _source_file AS source_file, 'negative_duration' AS rule FROM interventions WHERE coalesce(duration_hours < 0, false)
UNION ALL
SELECT 'interventions' AS table_name, intervention_id AS record_id, _source_file AS source_file, 'negative_cost' AS rule FROM interventions WHERE coalesce(parts_cost < 0 OR labor_cost < 0, false)
UNION ALL
SELECT 'interventions' AS table_name, intervention_id AS record_id, _source_file AS source_file, 'started_after_ingestion' AS rule FROM interventions WHERE coalesce(started_at > _ingested_at, false)
