SELECT * FROM ({{preventive_ratio}}) ORDER BY ratio DESC, equipment_id NULLS FIRST, equipment_name NULLS FIRST LIMIT 10
