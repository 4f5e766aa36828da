WITH u AS ({{maintenance_unified}})
, r AS (
  SELECT equipment_type, intervention_id, work_order_id, total_cost,
         CAST(row_number() OVER (PARTITION BY equipment_type ORDER BY total_cost DESC, intervention_id NULLS LAST, work_order_id NULLS LAST) AS INTEGER) AS cost_rank
  FROM u WHERE intervention_id IS NOT NULL AND total_cost IS NOT NULL)
SELECT equipment_type, cost_rank, intervention_id, work_order_id, total_cost FROM r WHERE cost_rank <= 3
