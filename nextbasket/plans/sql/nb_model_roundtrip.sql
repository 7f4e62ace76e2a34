-- Each customer's five best groups by Naive Bayes log-odds (rank before group).
WITH p AS (__PURCHASES__), train AS (SELECT * FROM p), __NB_WEIGHTS__,
f AS (SELECT DISTINCT customer_key, group_id AS j FROM p WHERE amount <> 0),
users AS (SELECT DISTINCT customer_key FROM p), __NB_SCORES__,
r AS (SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY sort_key DESC, group_id) AS rank FROM z)
SELECT customer_key, rank::INTEGER AS rank, group_id, round(prob, 6) AS score FROM r WHERE rank <= 5
