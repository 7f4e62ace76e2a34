-- Every customer against every vectored group by dot product with the mean factor.
WITH p AS (__PURCHASES__), __MEAN_FACTOR_SCORES__
SELECT customer_key, group_id, score,
       (row_number() OVER (PARTITION BY customer_key ORDER BY round(score, 9) DESC, group_id))::INTEGER AS rank
FROM ms
