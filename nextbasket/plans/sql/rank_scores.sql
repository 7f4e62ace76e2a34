-- Customers' groups ranked by net spend.
WITH p AS (__PURCHASES__),
s AS (SELECT customer_key, group_id, sum(amount) AS score FROM p GROUP BY 1, 2)
SELECT customer_key, group_id, score,
       (row_number() OVER (PARTITION BY customer_key ORDER BY score DESC, group_id))::INTEGER AS rank
FROM s
