SELECT strftime(creation_date, '%Y-%m') AS creation_month, count(*) AS count FROM work_orders WHERE creation_date IS NOT NULL GROUP BY 1 ORDER BY count DESC, creation_month LIMIT 1
