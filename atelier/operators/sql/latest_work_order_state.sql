SELECT work_order_id, equipment_id, work_order_type, status, priority, creation_date, planned_date, completion_date, assigned_technician, estimated_hours, actual_hours, _ingested_at AS last_updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY work_order_id ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST, work_order_id DESC NULLS LAST, equipment_id DESC NULLS LAST, work_order_type DESC NULLS LAST, status DESC NULLS LAST, priority DESC NULLS LAST, creation_date DESC NULLS LAST, planned_date DESC NULLS LAST, completion_date DESC NULLS LAST, assigned_technician DESC NULLS LAST, estimated_hours DESC NULLS LAST, actual_hours DESC NULLS LAST) AS rn
  FROM work_orders WHERE work_order_id IS NOT NULL) WHERE rn = 1
