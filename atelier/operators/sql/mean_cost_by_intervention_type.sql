SELECT intervention_type, avg(parts_cost + labor_cost) AS mean_cost, count(*) AS intervention_count FROM interventions GROUP BY 1 ORDER BY mean_cost DESC NULLS LAST, intervention_type NULLS FIRST
