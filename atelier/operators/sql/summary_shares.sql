WITH s AS ({{executive_summary}})
SELECT 'on_time' AS metric, 'on_time' AS label, on_time_pct AS percentage FROM s
UNION ALL SELECT 'on_time', 'late', CAST(round(CAST(CAST(CAST(100 - on_time_pct AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) FROM s
UNION ALL SELECT 'preventive_share', 'preventive', preventive_pct FROM s
UNION ALL SELECT 'preventive_share', 'corrective', CAST(round(CAST(CAST(CAST(100 - preventive_pct AS DOUBLE) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) FROM s
