-- Customers with at least four sessions x every group: history feature and last-session label.
WITH p AS (__PURCHASES__),
s AS (SELECT customer_key, max(ts) AS last_t FROM p GROUP BY 1 HAVING count(DISTINCT ts) > 3),
sums AS (SELECT customer_key, group_id,
                sum(CASE WHEN ts < last_t THEN amount END) AS h, sum(CASE WHEN ts = last_t THEN amount END) AS l
         FROM p JOIN s USING (customer_key) GROUP BY 1, 2),
grid AS (SELECT s.customer_key, g.group_id FROM s CROSS JOIN (SELECT DISTINCT group_id FROM p) g)
SELECT grid.customer_key, grid.group_id, coalesce(h <> 0, false) AS feature, coalesce(l <> 0, false) AS label
FROM grid LEFT JOIN sums USING (customer_key, group_id)
