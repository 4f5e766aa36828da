WITH r AS (SELECT CASE WHEN position('/' IN file_name) = 0 AND ends_with(file_name, '.csv') THEN
  CASE WHEN starts_with(file_name, 'equipments') THEN 'equipments' WHEN starts_with(file_name, 'work_orders') THEN 'work_orders'
       WHEN starts_with(file_name, 'interventions') THEN 'interventions' END END AS entity, file_name, body FROM landing_files),
p AS (SELECT entity, file_name, ends_with(body, chr(10)) AS lf,
             CASE WHEN ends_with(body, chr(10)) THEN string_split(body, chr(10))[1:-2] ELSE string_split(body, chr(10)) END AS parts
      FROM r WHERE entity IS NOT NULL),
x AS (SELECT entity, file_name, lf, len(parts) AS n, unnest(parts) AS piece, generate_subscripts(parts, 1) AS i FROM p)
SELECT entity, file_name, CAST(i - 1 AS INTEGER) AS line_number,
       CASE WHEN (i < n OR lf) AND ends_with(piece, chr(13)) THEN piece[1:-2] ELSE piece END AS line
FROM x WHERE i >= 2
