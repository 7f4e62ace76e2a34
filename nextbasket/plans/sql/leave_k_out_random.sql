-- One line per customer with at least four lines held out by the seeded MD5 of its line id.
WITH p AS (__PURCHASES__),
h AS (SELECT *, ('0x' || substr(md5('42:' || line_id::VARCHAR), 1, 8))::UBIGINT AS r FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY r DESC, line_id DESC) AS rn,
             count(*) OVER (PARTITION BY customer_key) AS n FROM h)
SELECT line_id, customer_key, group_id, ts, amount, CASE WHEN rn <= 1 THEN 'truth' ELSE 'history' END AS side
FROM r WHERE n >= 4
