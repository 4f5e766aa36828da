WITH o AS (SELECT w.priority, w.work_order_type, w.assigned_technician, e.equipment_type, e.location, e.criticality,
                  coalesce(w.completion_date > w.planned_date, false) AS late
           FROM ({{latest_work_order_state}}) w JOIN ({{latest_equipment_state}}) e USING (equipment_id)
           WHERE w.status = 'Terminé' AND w.completion_date IS NOT NULL),
whole AS (SELECT count(*) AS n, 100.0 * count(*) FILTER (late) / count(*) AS pct FROM o),
c AS (SELECT priority, work_order_type, assigned_technician, equipment_type, location, criticality, count(*) AS orders, count(*) FILTER (late) AS late_orders
      FROM o GROUP BY CUBE (priority, work_order_type, assigned_technician, equipment_type, location, criticality)
      HAVING bit_count(GROUPING(priority, work_order_type, assigned_technician, equipment_type, location, criticality)) BETWEEN 3 AND 5
         AND (GROUPING(priority) = 1 OR priority IS NOT NULL) AND (GROUPING(work_order_type) = 1 OR work_order_type IS NOT NULL)
         AND (GROUPING(assigned_technician) = 1 OR assigned_technician IS NOT NULL) AND (GROUPING(equipment_type) = 1 OR equipment_type IS NOT NULL)
         AND (GROUPING(location) = 1 OR location IS NOT NULL) AND (GROUPING(criticality) = 1 OR criticality IS NOT NULL))
SELECT c.*, 100.0 * late_orders / orders AS late_pct, 100.0 * late_orders / orders / nullif(pct, 0) AS lift FROM c, whole WHERE orders * 100 >= n
