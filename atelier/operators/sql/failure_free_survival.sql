WITH f AS (SELECT DISTINCT equipment_id, creation_date AS day FROM ({{latest_work_order_state}})
           WHERE work_order_type = 'Maintenance corrective' AND creation_date < DATE '2025-07-01'),
runs AS (SELECT e.equipment_type, (SELECT min(n.day) FROM f n WHERE n.equipment_id = f.equipment_id AND n.day > f.day) AS next, f.day
         FROM f JOIN ({{latest_equipment_state}}) e USING (equipment_id)),
lengths AS (SELECT equipment_type, CAST(coalesce(next, DATE '2025-07-01') - day AS INTEGER) AS days, next IS NOT NULL AS failed FROM runs),
ends AS (SELECT equipment_type, days, count(*) AS failures FROM lengths WHERE failed GROUP BY ALL),
risk AS (SELECT e.equipment_type, e.days, any_value(e.failures) AS failures, count(*) AS at_risk
         FROM ends e JOIN lengths l ON e.equipment_type IS NOT DISTINCT FROM l.equipment_type AND l.days >= e.days GROUP BY ALL)
SELECT equipment_type, days, at_risk, failures,
       100 * product(1 - failures / at_risk) OVER (PARTITION BY equipment_type ORDER BY days) AS survival_pct FROM risk
