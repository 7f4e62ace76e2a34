-- Per-session department spend, ranked within each customer and ts.
WITH p AS (__PURCHASES__),
s AS (SELECT DISTINCT customer_key, ts FROM p),
deps AS (SELECT DISTINCT department FROM product_groups),
cells AS (SELECT p.customer_key, p.ts, g.department, sum(p.amount) AS spend
          FROM p JOIN product_groups g USING (group_id) GROUP BY 1, 2, 3),
grid AS (SELECT s.customer_key, s.ts, deps.department, coalesce(cells.spend, 0)::DECIMAL(22,2) AS spend
         FROM s CROSS JOIN deps LEFT JOIN cells USING (customer_key, ts, department))
SELECT customer_key, ts, department, spend,
       (row_number() OVER (PARTITION BY customer_key, ts ORDER BY spend DESC, department::BLOB))::INTEGER AS rank
FROM grid
