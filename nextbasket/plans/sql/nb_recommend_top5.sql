-- Five best groups per customer from Naive Bayes fitted on the 90% training customers.
WITH p AS (__PURCHASES__),
hs AS (SELECT customer_key, ('0x' || substr(md5('42:' || customer_key), 1, 8))::UBIGINT / 4294967296.0 AS h
       FROM (SELECT DISTINCT customer_key FROM p)),
train AS (SELECT p.* FROM p JOIN hs USING (customer_key) WHERE h < 0.9), __NB_WEIGHTS__,
f AS (SELECT DISTINCT customer_key, group_id AS j FROM p WHERE amount <> 0),
users AS (SELECT DISTINCT customer_key FROM p), __NB_SCORES__,
r AS (SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY sort_key DESC, group_id) AS rank FROM z)
SELECT customer_key, group_id, round(prob, 6) AS score, rank::INTEGER AS rank FROM r WHERE rank <= 5
