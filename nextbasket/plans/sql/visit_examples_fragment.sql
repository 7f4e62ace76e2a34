-- Visit examples (vx): 28-day x 30-bucket grid before 2025-12-01, segment, label and side.
win AS (SELECT * FROM p WHERE ts >= TIMESTAMP '2025-11-03 00:00:00' AND ts < TIMESTAMP '2025-12-01 00:00:00'),
cells AS (SELECT customer_key, (date_diff('day', DATE '2025-11-03', ts::DATE) * 30 + group_id % 30) AS cell,
                 sum(amount)::DOUBLE AS v FROM win GROUP BY 1, 2),
ux AS (SELECT DISTINCT customer_key FROM win),
grid AS (SELECT ux.customer_key, list(coalesce(cells.v, 0.0) ORDER BY r.cell) AS features
         FROM ux CROSS JOIN range(0, 840) r(cell)
         LEFT JOIN cells ON cells.customer_key = ux.customer_key AND cells.cell = r.cell GROUP BY 1),
act AS (SELECT customer_key, count(DISTINCT ts::DATE)::INTEGER AS active_days FROM win GROUP BY 1),
back AS (SELECT DISTINCT customer_key FROM p
         WHERE ts >= TIMESTAMP '2025-12-01 00:00:00' AND ts < TIMESTAMP '2025-12-08 00:00:00'),
vx AS (SELECT g.customer_key, CASE WHEN a.active_days >= 8 THEN 'regular' ELSE 'irregular' END AS segment,
              a.active_days, CASE WHEN b.customer_key IS NULL THEN 0.0 ELSE 1.0 END AS label,
              CASE WHEN ('0x' || substr(md5('42:' || g.customer_key), 1, 8))::UBIGINT / 4294967296.0 < 0.9
                   THEN 'train' ELSE 'test' END AS split, g.features
       FROM grid g JOIN act a USING (customer_key) LEFT JOIN back b USING (customer_key))
