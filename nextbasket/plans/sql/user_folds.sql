-- Customers in two equal folds by the seeded MD5 of the card number.
WITH p AS (__PURCHASES__),
c AS (SELECT customer_key, count(*) AS n_lines,
             ('0x' || substr(md5('42:' || customer_key), 1, 8))::UBIGINT / 4294967296.0 AS h FROM p GROUP BY 1)
SELECT customer_key, (CASE WHEN h < 0.5 THEN 0 ELSE 1 END)::INTEGER AS fold, n_lines FROM c
