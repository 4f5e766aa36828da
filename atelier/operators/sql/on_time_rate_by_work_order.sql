WITH u AS ({{maintenance_unified}})
, o AS (
  SELECT work_order_id, max(delay_days) AS delay FROM u
  WHERE status = 'Terminé' AND completion_date IS NOT NULL AND work_order_id IS NOT NULL
  GROUP BY work_order_id)
SELECT count(*) AS completed_orders,
       CAST(sum(CASE WHEN coalesce(delay > 0, false) THEN 0 ELSE 1 END) AS BIGINT) AS on_time_orders,
       CAST(round(CAST(CAST(CAST(100.0::DOUBLE * (sum(CASE WHEN coalesce(delay > 0, false) THEN 0 ELSE 1 END)) / NULLIF(count(*), 0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS on_time_pct,
       CAST(round(CAST(CAST(CAST(avg(delay) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean_delay_days
FROM o
