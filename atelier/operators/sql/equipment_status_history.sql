WITH r AS (SELECT DISTINCT equipment_id, equipment_name, equipment_type, location, manufacturer, model, serial_number, installation_date, criticality, status, _ingested_at, _source_file FROM equipments WHERE equipment_id IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS rn, lag(status) OVER w AS prev FROM r
      WINDOW w AS (PARTITION BY equipment_id ORDER BY _ingested_at NULLS FIRST, _source_file NULLS FIRST, equipment_id NULLS FIRST, equipment_name NULLS FIRST, equipment_type NULLS FIRST, location NULLS FIRST, manufacturer NULLS FIRST, model NULLS FIRST, serial_number NULLS FIRST, installation_date NULLS FIRST, criticality NULLS FIRST, status NULLS FIRST)),
s AS (SELECT * FROM o WHERE rn = 1 OR status IS DISTINCT FROM prev)
SELECT equipment_id, status, _ingested_at AS valid_from,
       lead(_ingested_at) OVER (PARTITION BY equipment_id ORDER BY _ingested_at NULLS FIRST, _source_file NULLS FIRST, equipment_id NULLS FIRST, equipment_name NULLS FIRST, equipment_type NULLS FIRST, location NULLS FIRST, manufacturer NULLS FIRST, model NULLS FIRST, serial_number NULLS FIRST, installation_date NULLS FIRST, criticality NULLS FIRST, status NULLS FIRST) AS valid_to,
       lead(_ingested_at) OVER (PARTITION BY equipment_id ORDER BY _ingested_at NULLS FIRST, _source_file NULLS FIRST, equipment_id NULLS FIRST, equipment_name NULLS FIRST, equipment_type NULLS FIRST, location NULLS FIRST, manufacturer NULLS FIRST, model NULLS FIRST, serial_number NULLS FIRST, installation_date NULLS FIRST, criticality NULLS FIRST, status NULLS FIRST) IS NULL AS is_current
FROM s
