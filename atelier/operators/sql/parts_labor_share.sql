WITH di AS ({{dedupe_interventions}})
SELECT intervention_type, count(*) AS interventions, CAST(round(CAST(CAST(CAST(sum(parts_cost) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS parts_cost, CAST(round(CAST(CAST(CAST(sum(labor_cost) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS labor_cost,
       CAST(round(CAST(CAST(CAST(100 * sum(parts_cost) / NULLIF(sum(parts_cost) + sum(labor_cost), 0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS parts_share_pct
FROM di WHERE parts_cost IS NOT NULL AND labor_cost IS NOT NULL GROUP BY intervention_type
