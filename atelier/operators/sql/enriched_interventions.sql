SELECT *,
       parts_cost + labor_cost AS total_cost,
       CASE WHEN parts_cost + labor_cost < 100 THEN 'Faible' WHEN parts_cost + labor_cost < 300 THEN 'Moyen' ELSE 'Elevé' END AS cost_category,
       CASE WHEN duration_hours < 2 THEN 'Courte' WHEN duration_hours < 6 THEN 'Moyenne' ELSE 'Longue' END AS duration_category,
       coalesce(parts_cost > 0, false) AS has_parts,
       CASE WHEN duration_hours > 0 THEN CAST(round(CAST(CAST(CAST((parts_cost + labor_cost) / duration_hours AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS cost_per_hour
FROM interventions
