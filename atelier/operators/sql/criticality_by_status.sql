SELECT criticality, status, count(*) AS count FROM equipments GROUP BY 1, 2 ORDER BY criticality NULLS FIRST, count DESC, status NULLS FIRST
