WITH u AS ({{maintenance_unified}})
, m AS (
  SELECT assigned_technician, strftime(creation_date, '%Y-%m') AS month, count(*) AS interventions,
         coalesce(sum(duration_hours), 0.0) AS total_hours, count(DISTINCT work_order_id) AS work_orders
  FROM u WHERE assigned_technician IS NOT NULL AND intervention_id IS NOT NULL AND creation_date IS NOT NULL
  GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY total_hours DESC) AS INTEGER) AS hours_rank FROM m
