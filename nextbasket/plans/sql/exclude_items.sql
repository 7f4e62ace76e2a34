-- Ten best unrestricted groups per customer by Naive Bayes log-odds.
WITH p AS (__PURCHASES__), train AS (SELECT * FROM p), __NB_WEIGHTS__,
f AS (SELECT DISTINCT customer_key, group_id AS j FROM p WHERE amount <> 0),
users AS (SELECT DISTINCT customer_key FROM p), __NB_SCORES__,
c AS (SELECT * FROM z WHERE group_id NOT IN (SELECT group_id FROM product_groups WHERE restricted)),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY sort_key DESC, group_id) AS rank FROM c)
SELECT customer_key, group_id, round(prob, 6) AS score, rank::INTEGER AS rank FROM r WHERE rank <= 10
