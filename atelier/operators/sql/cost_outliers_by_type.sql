WITH di AS ({{dedupe_interventions}})
, c AS (SELECT *, parts_cost + labor_cost AS total_cost FROM di WHERE parts_cost IS NOT NULL AND labor_cost IS NOT NULL),
m AS (SELECT intervention_type, quantile_cont(total_cost, 0.5) AS median_cost FROM c GROUP BY intervention_type),
d AS (SELECT c.intervention_type, quantile_cont(abs(c.total_cost - m.median_cost), 0.5) AS mad_cost
      FROM c JOIN m ON c.intervention_type IS NOT DISTINCT FROM m.intervention_type GROUP BY c.intervention_type)
SELECT c.intervention_id, c.intervention_type, c.total_cost, m.median_cost, d.mad_cost,
       CAST(round(CAST(CAST(CAST((c.total_cost - m.median_cost) / d.mad_cost AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS robust_z
FROM c JOIN m ON c.intervention_type IS NOT DISTINCT FROM m.intervention_type
       JOIN d ON c.intervention_type IS NOT DISTINCT FROM d.intervention_type
WHERE d.mad_cost > 0 AND (c.total_cost - m.median_cost) / d.mad_cost > 5
