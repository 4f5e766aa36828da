WITH i AS (SELECT manufacturer, model, equipment_id, parts_cost, labor_cost
           FROM ({{dedupe_interventions}}) JOIN ({{latest_work_order_state}}) USING (work_order_id) JOIN ({{latest_equipment_state}}) USING (equipment_id)
           WHERE parts_cost IS NOT NULL AND labor_cost IS NOT NULL),
levels AS (SELECT 'manufacturer' AS level, manufacturer AS maker, NULL AS kind, * FROM i UNION ALL SELECT 'model', manufacturer, model, * FROM i)
SELECT level, maker, kind, count(*), count(DISTINCT equipment_id), sum(parts_cost), sum(labor_cost), sum(parts_cost) / count(*), sum(labor_cost) / count(*),
       sum(parts_cost) / count(DISTINCT equipment_id), sum(labor_cost) / count(DISTINCT equipment_id)
FROM levels GROUP BY level, maker, kind
