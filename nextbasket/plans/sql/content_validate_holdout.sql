-- Content recommender measured on the hidden last sessions of the test customers.
WITH bought AS (__PURCHASES__),
test AS (SELECT * FROM bought WHERE ('0x' || substr(md5('42:' || customer_key), 1, 8))::UBIGINT / 4294967296.0 >= 0.9),
last_ AS (SELECT customer_key, max(ts) AS last_t FROM test GROUP BY 1 HAVING count(DISTINCT ts) > 2),
hidden AS (SELECT t.* FROM test t JOIN last_ USING (customer_key) WHERE t.ts = last_t),
p AS (SELECT t.* FROM test t JOIN last_ USING (customer_key) WHERE t.ts < last_t),
lines AS (SELECT coalesce(l.amount, 0) AS amount, pr.group_id
          FROM (SELECT DISTINCT * FROM receipt_lines WHERE sku_id IS NOT NULL AND ts IS NOT NULL) l
          JOIN (SELECT sku_id, group_id FROM products WHERE group_id IS NOT NULL) pr USING (sku_id)
          WHERE l.line_id NOT IN (SELECT line_id FROM hidden)),
ti AS (SELECT group_id, sum(amount)::DOUBLE AS t_i FROM lines GROUP BY 1),
sp AS (SELECT customer_key, group_id, sum(amount)::DOUBLE AS spend FROM p GROUP BY 1, 2 HAVING sum(amount) > 0),
nw AS (SELECT customer_key, group_id,
              spend / max(spend) OVER (PARTITION BY customer_key) * ln((SELECT sum(t_i) FROM ti) / t_i) AS weight
       FROM sp JOIN ti USING (group_id) WHERE t_i > 0), __BASKETS__,
cs AS (SELECT bv.customer_key, gv.group_id, list_cosine_similarity(bv.vector, gv.vector) AS cosine FROM bv CROSS JOIN gv),
pred AS (SELECT customer_key, group_id,
                row_number() OVER (PARTITION BY customer_key ORDER BY round(cosine, 9) DESC, group_id) AS rank FROM cs),
truth AS (SELECT DISTINCT customer_key, group_id FROM hidden),
universe AS (SELECT count(*) AS m FROM (SELECT group_id FROM truth UNION SELECT group_id FROM pred)), __METRICS__
SELECT k, n_users, tp, fp, fn, tn, tn_std, precision, recall, fpr, fpr_std,
       global_precision, global_recall, global_fpr, global_fpr_std FROM metrics
