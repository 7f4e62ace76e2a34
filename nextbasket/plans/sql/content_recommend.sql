-- Five groups closest by cosine to each customer's basket vector.
WITH p AS (__PURCHASES__), __CONTENT_WEIGHTS__, __BASKETS__,
s AS (SELECT bv.customer_key, gv.group_id,
             list_dot_product(bv.vector, gv.vector) / (sqrt(list_dot_product(bv.vector, bv.vector)) * sqrt(list_dot_product(gv.vector, gv.vector))) AS cosine
      FROM bv CROSS JOIN gv),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY round(cosine, 9) DESC, group_id) AS rank FROM s)
SELECT customer_key, rank::INTEGER AS rank, group_id, cosine FROM r WHERE rank <= 5
