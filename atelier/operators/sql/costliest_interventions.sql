SELECT intervention_id, intervention_type, parts_cost, labor_cost, parts_cost + labor_cost AS total_cost FROM interventions ORDER BY total_cost DESC NULLS LAST, intervention_id NULLS LAST LIMIT 10
