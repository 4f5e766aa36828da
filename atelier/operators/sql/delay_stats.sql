SELECT avg(completion_date - planned_date) AS mean_delay_days,
       CAST(sum(CASE WHEN completion_date - planned_date > 0 THEN 1 ELSE 0 END) AS BIGINT) AS delayed_count,
       count(*) AS completed_count
FROM work_orders WHERE completion_date IS NOT NULL
