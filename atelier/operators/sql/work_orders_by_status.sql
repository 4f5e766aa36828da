SELECT status, count(*) AS count FROM work_orders GROUP BY status ORDER BY count DESC, status NULLS FIRST
