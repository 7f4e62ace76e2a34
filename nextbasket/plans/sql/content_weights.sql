-- Spend TF-IDF (tf) and its unit-length weights (nw) over the purchase CTE "p".
lines AS (SELECT COALESCE(l.amount, 0) AS amount, pr.group_id
          FROM (SELECT DISTINCT * FROM receipt_lines WHERE sku_id IS NOT NULL AND ts IS NOT NULL) l
          JOIN (SELECT sku_id, group_id FROM products WHERE group_id IS NOT NULL) pr USING (sku_id)),
ti AS (SELECT group_id, sum(amount) AS t_i FROM lines GROUP BY 1),
tt AS (SELECT sum(t_i) AS t FROM ti),
sp AS (SELECT customer_key, group_id, sum(amount) AS spend FROM p GROUP BY 1, 2 HAVING sum(amount) > 0),
kept AS (SELECT sp.*, ln(tt.t::DOUBLE / ti.t_i::DOUBLE) AS idf FROM sp JOIN ti USING (group_id), tt WHERE ti.t_i > 0),
tf AS (SELECT customer_key, group_id, spend,
              spend::DOUBLE / (max(spend) OVER (PARTITION BY customer_key))::DOUBLE * idf AS tfidf FROM kept),
nw0 AS (SELECT *, sqrt(sum(tfidf * tfidf) OVER (PARTITION BY customer_key)) AS nrm FROM tf),
nw AS (SELECT customer_key, group_id, tfidf / nrm AS weight FROM nw0 WHERE nrm > 0)
