-- Share of the catalog in anyone's Naive Bayes top k, for k = 1, 3, 5.
WITH p AS (__PURCHASES__), train AS (SELECT * FROM p), __NB_WEIGHTS__,
f AS (SELECT DISTINCT customer_key, group_id AS j FROM p WHERE amount <> 0),
users AS (SELECT DISTINCT customer_key FROM p), __NB_SCORES__,
r AS (SELECT *, row_number() OVER (PARTITION BY customer_key ORDER BY sort_key DESC, group_id) AS rank FROM z),
ks AS (SELECT unnest([1, 3, 5]) AS k),
nc AS (SELECT count(DISTINCT group_id) AS n_catalog FROM p)
SELECT k::INTEGER AS k, (SELECT count(DISTINCT group_id) FROM r WHERE rank <= k) AS n_recommended, n_catalog,
       (SELECT count(DISTINCT group_id) FROM r WHERE rank <= k) / n_catalog AS coverage
FROM ks, nc
