-- Purchase indicators of every customer for every group bought by anyone.
WITH p AS (__PURCHASES__),
cells AS (SELECT customer_key, group_id, sum(amount) <> 0 AS bought, bool_or(amount <> 0) AS bought_any_line
          FROM p GROUP BY 1, 2),
grid AS (SELECT u.customer_key, g.group_id FROM (SELECT DISTINCT customer_key FROM p) u
         CROSS JOIN (SELECT DISTINCT group_id FROM p) g)
SELECT grid.customer_key, grid.group_id, coalesce(bought, false) AS bought,
       coalesce(bought_any_line, false) AS bought_any_line
FROM grid LEFT JOIN cells USING (customer_key, group_id)
