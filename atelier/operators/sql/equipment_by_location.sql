SELECT location, count(*) AS count FROM equipments GROUP BY location ORDER BY count DESC, location NULLS FIRST
