-- Customers numbered from 0 by their earliest (ts, line_id).
WITH p AS (__PURCHASES__),
f AS (SELECT customer_key, min(ts) AS t FROM p GROUP BY 1),
f2 AS (SELECT f.customer_key, f.t, min(p.line_id) AS l FROM f JOIN p ON p.customer_key = f.customer_key AND p.ts = f.t GROUP BY 1, 2)
SELECT customer_key, (row_number() OVER (ORDER BY t, l, customer_key) - 1)::INTEGER AS user_id FROM f2
