-- Last line by (ts, line_id) of each customer with at least four lines held out.
WITH p AS (__PURCHASES__),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY ts DESC, line_id DESC) AS rn,
             count(*) OVER (PARTITION BY customer_key) AS n FROM p)
SELECT line_id, customer_key, group_id, ts, amount, CASE WHEN rn <= 1 THEN 'truth' ELSE 'history' END AS side
FROM r WHERE n >= 4
