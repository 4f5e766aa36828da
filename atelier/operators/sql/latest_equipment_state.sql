SELECT equipment_id, equipment_name, equipment_type, location, manufacturer, model, serial_number, installation_date, criticality, status, _ingested_at AS last_updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST, equipment_id DESC NULLS LAST, equipment_name DESC NULLS LAST, equipment_type DESC NULLS LAST, location DESC NULLS LAST, manufacturer DESC NULLS LAST, model DESC NULLS LAST, serial_number DESC NULLS LAST, installation_date DESC NULLS LAST, criticality DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM equipments WHERE equipment_id IS NOT NULL) WHERE rn = 1
