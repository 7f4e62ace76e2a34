-- Purchase lines with dense customer and group ids.
WITH p AS (__PURCHASES__),
fu AS (SELECT customer_key, min(ts) AS t FROM p GROUP BY 1),
fu2 AS (SELECT fu.customer_key, fu.t, min(p.line_id) AS l FROM fu JOIN p ON p.customer_key = fu.customer_key AND p.ts = fu.t GROUP BY 1, 2),
u AS (SELECT customer_key, (row_number() OVER (ORDER BY t, l, customer_key) - 1)::INTEGER AS user_id FROM fu2),
fi AS (SELECT group_id, min(ts) AS t FROM p GROUP BY 1),
fi2 AS (SELECT fi.group_id, fi.t, min(p.line_id) AS l FROM fi JOIN p ON p.group_id = fi.group_id AND p.ts = fi.t GROUP BY 1, 2),
i AS (SELECT group_id, (row_number() OVER (ORDER BY t, l, group_id) - 1)::INTEGER AS item_id FROM fi2)
SELECT p.line_id AS seq, u.user_id, i.item_id, p.ts, p.amount
FROM p JOIN u USING (customer_key) JOIN i USING (group_id)
