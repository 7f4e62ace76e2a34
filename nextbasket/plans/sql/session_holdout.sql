-- Last session as truth, earlier ones as history, for customers with more than two sessions.
WITH p AS (__PURCHASES__),
s AS (SELECT customer_key, max(ts) AS last_t FROM p GROUP BY 1 HAVING count(DISTINCT ts) > 2)
SELECT customer_key, group_id, CASE WHEN ts = last_t THEN 'truth' ELSE 'history' END AS side,
       sum(amount) AS amount, max(ts) AS last_ts, count(*) AS n_lines
FROM p JOIN s USING (customer_key) GROUP BY 1, 2, 3
