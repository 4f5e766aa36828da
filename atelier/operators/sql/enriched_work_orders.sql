SELECT *,
       CAST(planned_date - creation_date AS INTEGER) AS planned_duration_days,
       CAST(completion_date - creation_date AS INTEGER) AS actual_duration_days,
       CAST(completion_date - planned_date AS INTEGER) AS delay_days,
       coalesce(completion_date - planned_date > 0, false) AS is_delayed,
       CAST(CASE priority WHEN 'Très urgent' THEN 4 WHEN 'Urgent' THEN 3 WHEN 'Normal' THEN 2 ELSE 1 END AS INTEGER) AS priority_score,
       actual_hours - estimated_hours AS hours_variance
FROM work_orders
