WITH i AS (SELECT assigned_technician, epoch_us(started_at) AS a, epoch_us(started_at) + CAST(round(duration_hours * 3.6e9) AS BIGINT) AS b
           FROM ({{dedupe_interventions}}) JOIN ({{latest_work_order_state}}) USING (work_order_id)
           WHERE started_at IS NOT NULL AND duration_hours > 0 AND isfinite(duration_hours) AND assigned_technician IS NOT NULL),
d AS (SELECT *, unnest(generate_series(a // 86400000000, (b - 1) // 86400000000)) AS day FROM i),
parts AS (SELECT row_number() OVER () AS part, assigned_technician, day, greatest(a, day * 86400000000) AS a, least(b, (day + 1) * 86400000000) AS b FROM d),
cuts AS (SELECT assigned_technician, day, a AS t FROM parts UNION SELECT assigned_technician, day, b FROM parts),
pieces AS (SELECT *, lead(t) OVER (PARTITION BY assigned_technician, day ORDER BY t) AS u FROM cuts),
covered AS (SELECT p.assigned_technician, p.day, t, u, count(*) AS n
            FROM pieces p JOIN parts q ON p.assigned_technician = q.assigned_technician AND p.day = q.day AND q.a <= t AND q.b >= u GROUP BY ALL)
SELECT assigned_technician, DATE '1970-01-01' + CAST(day AS INTEGER) AS day, sum(n * (u - t)) / 3.6e9 AS booked_hours, sum(u - t) / 3.6e9 AS busy_hours,
       coalesce(sum(u - t) FILTER (n > 1), 0) / 3.6e9 AS double_booked_hours
FROM covered GROUP BY ALL
