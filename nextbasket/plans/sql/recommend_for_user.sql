-- Five best groups for the customers whose card number ends in 7.
WITH p AS (__PURCHASES__), train AS (SELECT * FROM p), __NB_WEIGHTS__,
f AS (SELECT DISTINCT customer_key, group_id AS j FROM p WHERE amount <> 0),
users AS (SELECT DISTINCT customer_key FROM p WHERE customer_key LIKE '%7'), __NB_SCORES__,
r AS (SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY sort_key DESC, group_id) AS rank FROM z)
SELECT customer_key, group_id, round(prob, 6) AS score, rank::INTEGER AS rank FROM r WHERE rank <= 5
