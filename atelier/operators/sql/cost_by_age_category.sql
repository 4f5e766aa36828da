WITH u AS ({{maintenance_unified}})
, b AS (
  SELECT *, CASE WHEN age_years < 2 THEN 'Neuf' WHEN age_years < 5 THEN 'Récent' WHEN age_years < 10 THEN 'Mature' ELSE 'Ancien' END AS age_category
  FROM u WHERE intervention_id IS NOT NULL AND total_cost IS NOT NULL)
SELECT age_category, CAST(round(CAST(CAST(CAST(sum(total_cost) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS total_cost, CAST(round(CAST(CAST(CAST(avg(total_cost) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean_cost, count(*) AS intervention_count
FROM b GROUP BY age_category
ORDER BY CASE age_category WHEN 'Neuf' THEN 1 WHEN 'Récent' THEN 2 WHEN 'Mature' THEN 3 ELSE 4 END
