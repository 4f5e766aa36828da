WITH u AS ({{maintenance_unified}})
, g AS (
  SELECT work_order_type, count(*) AS row_count, avg(total_cost) AS mc, avg(duration_hours) AS md
  FROM u WHERE work_order_type IN ('Maintenance préventive', 'Maintenance corrective') AND intervention_id IS NOT NULL
  GROUP BY work_order_type)
SELECT work_order_type, row_count, CAST(round(CAST(CAST(CAST(100.0::DOUBLE * (row_count) / NULLIF(sum(row_count) OVER (), 0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS share_pct,
       CAST(round(CAST(CAST(CAST(mc AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean_cost, CAST(round(CAST(CAST(CAST(md AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean_duration_hours
FROM g ORDER BY row_count DESC, work_order_type
