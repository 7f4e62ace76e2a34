-- Customers split 90/10 by the seeded MD5 of the card number.
WITH p AS (__PURCHASES__),
c AS (SELECT customer_key, count(*) AS n_lines, count(DISTINCT group_id) AS n_groups,
             ('0x' || substr(md5('42:' || customer_key), 1, 8))::UBIGINT / 4294967296.0 AS h FROM p GROUP BY 1)
SELECT customer_key, CASE WHEN h < 0.9 THEN 'train' ELSE 'test' END AS side, n_lines, n_groups FROM c
