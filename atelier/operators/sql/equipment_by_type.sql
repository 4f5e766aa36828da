SELECT equipment_type, count(*) AS count FROM equipments GROUP BY equipment_type ORDER BY count DESC, equipment_type NULLS FIRST
