SELECT 'equipments' AS table_name, min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at,
       count(DISTINCT _source_file) AS source_files,
       (SELECT count(*) FROM equipments WHERE _ingested_at > (SELECT max(_ingested_at) FROM equipments) - INTERVAL 24 HOURS) AS rows_last_day
FROM equipments
UNION ALL
SELECT 'work_orders' AS table_name, min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at,
       count(DISTINCT _source_file) AS source_files,
       (SELECT count(*) FROM work_orders WHERE _ingested_at > (SELECT max(_ingested_at) FROM work_orders) - INTERVAL 24 HOURS) AS rows_last_day
FROM work_orders
UNION ALL
SELECT 'interventions' AS table_name, min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at,
       count(DISTINCT _source_file) AS source_files,
       (SELECT count(*) FROM interventions WHERE _ingested_at > (SELECT max(_ingested_at) FROM interventions) - INTERVAL 24 HOURS) AS rows_last_day
FROM interventions
