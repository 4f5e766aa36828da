SELECT strftime(creation_date, '%Y-%m') AS creation_month, count(*) AS count FROM work_orders GROUP BY 1 ORDER BY 1 NULLS FIRST
