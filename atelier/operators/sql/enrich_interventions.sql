SELECT intervention_id, total_cost, cost_category, duration_category, has_parts, cost_per_hour FROM ({{enriched_interventions}})
