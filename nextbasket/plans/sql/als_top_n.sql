-- Ten best unbought, unrestricted groups per customer by mean-factor dot product.
WITH p AS (__PURCHASES__), __MEAN_FACTOR_SCORES__,
c AS (SELECT * FROM ms WHERE group_id NOT IN (SELECT group_id FROM product_groups WHERE restricted)
        AND NOT EXISTS (SELECT 1 FROM p WHERE p.customer_key = ms.customer_key AND p.group_id = ms.group_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY round(score, 9) DESC, group_id) AS rank FROM c)
SELECT customer_key, group_id, score, rank::INTEGER AS rank FROM r WHERE rank <= 10
