SELECT work_order_id, planned_duration_days, actual_duration_days, delay_days, is_delayed, priority_score, hours_variance FROM ({{enriched_work_orders}})
