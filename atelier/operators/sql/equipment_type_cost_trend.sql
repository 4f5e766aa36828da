WITH u AS ({{maintenance_unified}}),
q AS (SELECT equipment_type, CAST(year(creation_date) AS VARCHAR) || '-Q' || CAST(quarter(creation_date) AS VARCHAR) AS quarter,
             sum(total_cost) AS t, count(*) AS intervention_count, min(year(creation_date) * 4 + quarter(creation_date)) AS number
      FROM u WHERE intervention_id IS NOT NULL AND total_cost IS NOT NULL AND creation_date IS NOT NULL GROUP BY 1, 2)
SELECT equipment_type, quarter, CAST(round(CAST(CAST(CAST(t AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS total_cost, intervention_count,
       CAST(round(CAST(CAST(CAST(CASE WHEN lag(number) OVER w = number - 1 THEN t - lag(t) OVER w END AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS change_on_previous
FROM q WINDOW w AS (PARTITION BY equipment_type ORDER BY number)
