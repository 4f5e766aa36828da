SELECT avg(cost_per_hour) AS mean_cost_per_hour, min(cost_per_hour) AS min_cost_per_hour, max(cost_per_hour) AS max_cost_per_hour FROM ({{enriched_interventions}})
