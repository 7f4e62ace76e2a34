-- Sessions (distinct ts) of each customer, numbered in time order.
WITH p AS (__PURCHASES__),
s AS (SELECT customer_key, ts, count(*) AS n_lines FROM p GROUP BY 1, 2)
SELECT customer_key, ts,
       (row_number() OVER (PARTITION BY customer_key ORDER BY ts))::INTEGER AS session_no,
       (count(*) OVER (PARTITION BY customer_key))::INTEGER AS n_sessions, n_lines
FROM s
