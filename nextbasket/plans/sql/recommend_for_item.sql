-- Ten customers most likely to buy each group next.
WITH p AS (__PURCHASES__), train AS (SELECT * FROM p), __NB_WEIGHTS__,
f AS (SELECT DISTINCT customer_key, group_id AS j FROM p WHERE amount <> 0),
users AS (SELECT DISTINCT customer_key FROM p), __NB_SCORES__,
r AS (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY sort_key DESC, customer_key) AS rank FROM z)
SELECT group_id, rank::INTEGER AS rank, customer_key, round(prob, 6) AS score FROM r WHERE rank <= 10
