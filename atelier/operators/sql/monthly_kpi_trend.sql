WITH u AS ({{maintenance_unified}})
, m AS (
  SELECT strftime(creation_date, '%Y-%m') AS month,
         CAST(sum(CASE WHEN status = 'Terminé' AND completion_date IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS completed_rows,
         sum(CASE WHEN status = 'Terminé' AND completion_date IS NOT NULL AND NOT is_delayed THEN 1 ELSE 0 END) AS ot,
         CAST(sum(CASE WHEN intervention_id IS NOT NULL AND duration_hours IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS intervention_count,
         avg(CASE WHEN intervention_id IS NOT NULL THEN duration_hours END) AS mh,
         sum(CASE WHEN intervention_id IS NOT NULL THEN total_cost END) AS tc
  FROM u GROUP BY 1)
SELECT month, completed_rows, CAST(round(CAST(CAST(CAST(100.0::DOUBLE * (ot) / NULLIF(completed_rows, 0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS on_time_pct, intervention_count,
       CAST(round(CAST(CAST(CAST(mh AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mttr_hours, CAST(round(CAST(CAST(CAST(tc AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS total_cost
FROM m ORDER BY month NULLS FIRST
