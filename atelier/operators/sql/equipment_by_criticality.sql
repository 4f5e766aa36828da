SELECT criticality, count(*) AS count FROM equipments GROUP BY criticality ORDER BY count DESC, criticality NULLS FIRST
