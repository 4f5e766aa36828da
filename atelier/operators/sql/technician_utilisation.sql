SELECT assigned_technician, CAST(date_trunc('week', started_at) AS DATE) AS week_start, count(*) AS interventions,
       sum(duration_hours) AS booked_hours, 100 * sum(duration_hours) / 35 AS utilisation_pct
FROM ({{dedupe_interventions}}) JOIN ({{latest_work_order_state}}) USING (work_order_id)
WHERE started_at IS NOT NULL AND duration_hours > 0 AND assigned_technician IS NOT NULL
GROUP BY 1, 2
