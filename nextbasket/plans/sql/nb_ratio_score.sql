-- Log scores of the ratio form of Naive Bayes, ranked per customer.
WITH p AS (__PURCHASES__), train AS (SELECT * FROM p), __NB_WEIGHTS__,
rw AS (SELECT i, j, ln(((c + 1) / (n_i + 2)) / (1 - (c + 1) / (n_i + 2)))
                     - ln(((m_j + 1) / (n + 2)) / (1 - (m_j + 1) / (n + 2))) AS weight,
              ln((1 - (c + 1) / (n_i + 2)) / (1 - (m_j + 1) / (n + 2))) AS neg, n_i, n FROM w),
rb AS (SELECT i, max(n_i) AS n_i, CASE WHEN max(n_i) > 0 THEN ln(max(n_i) / max(n)) + sum(neg) END AS bias
       FROM rw GROUP BY i),
f AS (SELECT DISTINCT customer_key, group_id AS j FROM p WHERE amount <> 0),
users AS (SELECT DISTINCT customer_key FROM p),
zsum AS (SELECT f.customer_key, rw.i, sum(rw.weight) AS s FROM f JOIN rw USING (j) GROUP BY 1, 2),
z AS (SELECT u.customer_key, b.i AS group_id, b.bias + COALESCE(zs.s, 0) AS log_score
      FROM users u CROSS JOIN rb b LEFT JOIN zsum zs ON zs.customer_key = u.customer_key AND zs.i = b.i)
SELECT customer_key, group_id, log_score,
       (row_number() OVER (PARTITION BY customer_key ORDER BY round(log_score, 9) DESC NULLS LAST, group_id))::INTEGER AS rank
FROM z
