SELECT work_order_type, count(*) AS count FROM work_orders GROUP BY work_order_type ORDER BY count DESC, work_order_type NULLS FIRST
