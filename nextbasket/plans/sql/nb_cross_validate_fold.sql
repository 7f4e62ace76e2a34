-- One fold (__FOLD__) of the five-fold Naive Bayes cross-validation.
WITH p AS (__PURCHASES__),
hs AS (SELECT customer_key, floor(5 * ('0x' || substr(md5('42:' || customer_key), 1, 8))::UBIGINT / 4294967296.0) AS fold
       FROM (SELECT DISTINCT customer_key FROM p)),
train AS (SELECT p.* FROM p JOIN hs USING (customer_key) WHERE fold <> __FOLD__), __NB_WEIGHTS__,
test AS (SELECT p.* FROM p JOIN hs USING (customer_key) WHERE fold = __FOLD__),
ts_ AS (SELECT customer_key, max(ts) AS last_t FROM test GROUP BY 1 HAVING count(DISTINCT ts) > 2),
truth AS (SELECT DISTINCT t.customer_key, t.group_id FROM test t JOIN ts_ USING (customer_key) WHERE t.ts = last_t),
f AS (SELECT t.customer_key, t.group_id AS j FROM test t JOIN ts_ USING (customer_key) WHERE t.ts < last_t
      GROUP BY 1, 2 HAVING sum(amount) <> 0),
users AS (SELECT customer_key FROM ts_), __NB_SCORES__,
pred AS (SELECT customer_key, group_id, row_number() OVER (PARTITION BY customer_key ORDER BY sort_key DESC, group_id) AS rank FROM z),
universe AS (SELECT count(DISTINCT group_id) AS m FROM p), __METRICS__
SELECT __FOLD__::INTEGER AS fold, k, precision, recall, global_precision, global_recall, n_users FROM metrics
