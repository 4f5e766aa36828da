WITH di AS ({{dedupe_interventions}})
SELECT intervention_type, count(*) AS n,
       quantile_cont(duration_hours, 0.5) AS p50, quantile_cont(duration_hours, 0.9) AS p90, quantile_cont(duration_hours, 0.99) AS p99
FROM di WHERE duration_hours IS NOT NULL GROUP BY intervention_type
