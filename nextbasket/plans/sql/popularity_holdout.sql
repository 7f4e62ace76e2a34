-- Popularity baseline: last session of customers with more than two sessions as truth,
-- the catalog ranked by distinct buyers before their last session as predictions.
el AS (SELECT customer_key, max(ts) AS last_t FROM p GROUP BY 1 HAVING count(DISTINCT ts) > 2),
truth AS (SELECT DISTINCT p.customer_key, p.group_id FROM p JOIN el USING (customer_key) WHERE p.ts = el.last_t),
hist AS (SELECT p.customer_key, p.group_id FROM p JOIN el USING (customer_key) WHERE p.ts < el.last_t),
popg AS (SELECT g.group_id, count(DISTINCT hist.customer_key) AS b
         FROM (SELECT DISTINCT group_id FROM p) g LEFT JOIN hist USING (group_id) GROUP BY 1),
ord AS (SELECT group_id, row_number() OVER (ORDER BY b DESC, group_id) AS rank FROM popg),
pred AS (SELECT el.customer_key, ord.group_id, ord.rank FROM el CROSS JOIN ord),
universe AS (SELECT count(DISTINCT group_id) AS m FROM (SELECT group_id FROM truth UNION SELECT group_id FROM pred))
