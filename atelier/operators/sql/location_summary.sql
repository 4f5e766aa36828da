WITH g AS (SELECT location, count(*) AS n FROM equipments GROUP BY location)
SELECT (SELECT count(*) FROM g) AS location_count,
       (SELECT location FROM g ORDER BY n DESC, location NULLS LAST LIMIT 1) AS top_location,
       (SELECT max(n) FROM g) AS top_count
