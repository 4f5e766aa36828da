WITH u AS ({{maintenance_unified}})
, g AS (
  SELECT equipment_id, equipment_name,
         CAST(sum(CASE WHEN work_order_type = 'Maintenance préventive' THEN 1 ELSE 0 END) AS BIGINT) AS preventive_rows,
         CAST(sum(CASE WHEN work_order_type = 'Maintenance corrective' THEN 1 ELSE 0 END) AS BIGINT) AS corrective_rows
  FROM u WHERE work_order_type IN ('Maintenance préventive', 'Maintenance corrective')
  GROUP BY equipment_id, equipment_name)
SELECT *, CAST(round(CAST(preventive_rows AS DECIMAL(38,10)) / corrective_rows, 2) AS DOUBLE) AS ratio
FROM g WHERE corrective_rows > 0
ORDER BY ratio DESC, equipment_id NULLS FIRST, equipment_name NULLS FIRST
