-- Log loss and RMSE of held-out Naive Bayes probabilities over the whole catalog.
WITH p AS (__PURCHASES__),
hs AS (SELECT customer_key, ('0x' || substr(md5('42:' || customer_key), 1, 8))::UBIGINT / 4294967296.0 AS h
       FROM (SELECT DISTINCT customer_key FROM p)),
train AS (SELECT p.* FROM p JOIN hs USING (customer_key) WHERE h < 0.9), __NB_WEIGHTS__,
test AS (SELECT p.* FROM p JOIN hs USING (customer_key) WHERE h >= 0.9),
ts_ AS (SELECT customer_key, max(ts) AS last_t FROM test GROUP BY 1 HAVING count(DISTINCT ts) > 2),
truth AS (SELECT DISTINCT t.customer_key, t.group_id FROM test t JOIN ts_ USING (customer_key) WHERE t.ts = last_t),
f AS (SELECT t.customer_key, t.group_id AS j FROM test t JOIN ts_ USING (customer_key) WHERE t.ts < last_t
      GROUP BY 1, 2 HAVING sum(amount) <> 0),
users AS (SELECT customer_key FROM ts_), __NB_SCORES__,
y AS (SELECT z.prob AS s, CASE WHEN truth.customer_key IS NULL THEN 0.0 ELSE 1.0 END AS y
      FROM z LEFT JOIN truth USING (customer_key, group_id))
SELECT count(*) AS n_pairs,
       avg(-(y * ln(greatest(least(s, 1 - 1e-15), 1e-15)) + (1 - y) * ln(1 - greatest(least(s, 1 - 1e-15), 1e-15)))) AS log_loss,
       sqrt(avg((s - y) * (s - y))) AS rmse
FROM y
