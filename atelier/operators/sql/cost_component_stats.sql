SELECT sum(parts_cost) AS total_parts_cost, sum(labor_cost) AS total_labor_cost, avg(parts_cost) AS mean_parts_cost, avg(labor_cost) AS mean_labor_cost FROM interventions
