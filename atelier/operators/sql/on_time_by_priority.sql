WITH u AS ({{maintenance_unified}})
SELECT priority, count(*) AS completed_rows,
       CAST(round(CAST(CAST(CAST(100.0::DOUBLE * (sum(CASE WHEN NOT is_delayed THEN 1 ELSE 0 END)) / NULLIF(count(*), 0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS on_time_pct
FROM u WHERE status = 'Terminé' AND completion_date IS NOT NULL
GROUP BY priority ORDER BY on_time_pct DESC, priority NULLS FIRST
