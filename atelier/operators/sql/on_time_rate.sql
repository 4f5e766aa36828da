WITH u AS ({{maintenance_unified}})
SELECT count(*) AS completed_rows,
       CAST(sum(CASE WHEN NOT is_delayed THEN 1 ELSE 0 END) AS BIGINT) AS on_time_rows,
       CAST(round(CAST(CAST(CAST(100.0::DOUBLE * (sum(CASE WHEN NOT is_delayed THEN 1 ELSE 0 END)) / NULLIF(count(*), 0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS on_time_pct,
       CAST(round(CAST(CAST(CAST(avg(delay_days) AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean_delay_days
FROM u WHERE status = 'Terminé' AND completion_date IS NOT NULL
