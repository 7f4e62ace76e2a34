-- The ten most popular groups each customer has not bought.
WITH p AS (__PURCHASES__),
pop AS (SELECT group_id, count(DISTINCT customer_key) AS popularity FROM p GROUP BY 1),
grid AS (SELECT u.customer_key, pop.group_id, pop.popularity
         FROM (SELECT DISTINCT customer_key FROM p) u CROSS JOIN pop),
c AS (SELECT * FROM grid WHERE NOT EXISTS
        (SELECT 1 FROM p WHERE p.customer_key = grid.customer_key AND p.group_id = grid.group_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY popularity DESC, group_id) AS rank FROM c)
SELECT customer_key, group_id, popularity, rank::INTEGER AS rank FROM r WHERE rank <= 10
