SELECT work_order_id, creation_date, strftime(creation_date, '%Y-%m') AS creation_month, CAST(weekofyear(creation_date) AS INTEGER) AS creation_week FROM work_orders
