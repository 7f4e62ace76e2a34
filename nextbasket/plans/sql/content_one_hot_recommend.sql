-- Content recommendations with one-hot group vectors.
WITH p AS (__PURCHASES__), __CONTENT_WEIGHTS__,
cat AS (SELECT DISTINCT group_id FROM p),
cs AS (SELECT customer_key, group_id, weight / sqrt(sum(weight * weight) OVER (PARTITION BY customer_key)) AS c FROM nw),
s AS (SELECT u.customer_key, cat.group_id, coalesce(cs.c, 0.0) AS cosine
      FROM (SELECT DISTINCT customer_key FROM nw) u CROSS JOIN cat
      LEFT JOIN cs ON cs.customer_key = u.customer_key AND cs.group_id = cat.group_id),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY round(cosine, 9) DESC, group_id) AS rank FROM s)
SELECT customer_key, rank::INTEGER AS rank, group_id, cosine FROM r WHERE rank <= 5
