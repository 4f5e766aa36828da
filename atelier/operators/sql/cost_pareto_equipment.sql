WITH u AS ({{maintenance_unified}})
, e AS (
  SELECT equipment_id, sum(total_cost) AS total_cost FROM u
  WHERE intervention_id IS NOT NULL AND total_cost IS NOT NULL AND equipment_id IS NOT NULL GROUP BY equipment_id),
r AS (SELECT *, row_number() OVER (ORDER BY total_cost DESC, equipment_id) AS cost_rank,
             sum(total_cost) OVER (ORDER BY total_cost DESC, equipment_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
             sum(total_cost) OVER () AS grand FROM e)
SELECT equipment_id, total_cost, cost_rank,
       CASE WHEN grand <> 0 THEN CAST(round(CAST(CAST(CAST(100 * run / grand AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END AS cumulative_pct,
       coalesce(100 * (run - total_cost) / grand < 80, false) AS in_top_80
FROM r ORDER BY cost_rank
