SELECT status, count(*) AS count FROM equipments GROUP BY status ORDER BY count DESC, status NULLS FIRST
