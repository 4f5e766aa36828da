WITH ws AS ({{latest_work_order_state}}),
o AS (SELECT work_order_id, assigned_technician, planned_date,
             CASE priority WHEN 'Très urgent' THEN 4 WHEN 'Urgent' THEN 3 WHEN 'Normal' THEN 2 ELSE 1 END AS score,
             CASE WHEN estimated_hours > 0 THEN CAST(round(CAST(CAST(estimated_hours AS VARCHAR) AS DECIMAL(38,18)), 2) AS DECIMAL(20,2)) ELSE 0 END AS h
      FROM ws WHERE completion_date IS NULL AND (status IS NULL OR status <> 'Annulé')),
q AS (SELECT *, row_number() OVER w AS pos, coalesce(sum(h) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM o WHERE assigned_technician IS NOT NULL
      WINDOW w AS (PARTITION BY assigned_technician ORDER BY score DESC, planned_date ASC NULLS LAST, work_order_id))
SELECT work_order_id, assigned_technician, pos AS queue_position, CAST(before AS DOUBLE) AS hours_before,
       DATE '2025-07-07' + CAST(7 * floor(before / 35) AS INTEGER) AS start_week FROM q
UNION ALL SELECT work_order_id, NULL, NULL, NULL, NULL FROM o WHERE assigned_technician IS NULL
