-- Naive Bayes scores of every customer for every group, ranked per customer.
WITH p AS (__PURCHASES__), train AS (SELECT * FROM p), __NB_WEIGHTS__,
f AS (SELECT DISTINCT customer_key, group_id AS j FROM p WHERE amount <> 0),
users AS (SELECT DISTINCT customer_key FROM p), __NB_SCORES__
SELECT customer_key, group_id, round(prob, 6) AS score,
       (row_number() OVER (PARTITION BY customer_key ORDER BY sort_key DESC, group_id))::INTEGER AS rank
FROM z
