-- Naive Bayes weights and biases fitted on the CTE "train", catalog = all groups of "p".
sess AS (SELECT customer_key, count(DISTINCT ts) AS n_sessions, max(ts) AS last_ts
         FROM train GROUP BY customer_key),
ex AS (SELECT t.customer_key, group_id,
              sum(CASE WHEN ts < last_ts THEN amount END) AS hist,
              sum(CASE WHEN ts = last_ts THEN amount END) AS last
       FROM train t JOIN sess USING (customer_key) WHERE n_sessions > 3
       GROUP BY t.customer_key, group_id),
h AS (SELECT customer_key, group_id FROM ex WHERE hist <> 0),
l AS (SELECT customer_key, group_id FROM ex WHERE last <> 0),
big_n AS (SELECT count(*)::DOUBLE AS n FROM sess WHERE n_sessions > 3),
cat AS (SELECT DISTINCT group_id FROM p),
ni AS (SELECT c.group_id, count(l.customer_key)::DOUBLE AS n_i FROM cat c LEFT JOIN l USING (group_id) GROUP BY c.group_id),
mj AS (SELECT c.group_id, count(h.customer_key)::DOUBLE AS m_j FROM cat c LEFT JOIN h USING (group_id) GROUP BY c.group_id),
cij AS (SELECT l.group_id AS i, h.group_id AS j, count(*)::DOUBLE AS c
        FROM l JOIN h USING (customer_key) GROUP BY 1, 2),
grid AS (SELECT ni.group_id AS i, mj.group_id AS j, n_i, m_j, COALESCE(cij.c, 0) AS c, big_n.n AS n
         FROM ni CROSS JOIN mj CROSS JOIN big_n LEFT JOIN cij ON cij.i = ni.group_id AND cij.j = mj.group_id),
w AS (SELECT i, j, n_i, m_j, c, n,
             ln(((c + 1) / (n_i + 2)) / (1 - (c + 1) / (n_i + 2)))
               - ln(((m_j - c + 1) / (n - n_i + 2)) / (1 - (m_j - c + 1) / (n - n_i + 2))) AS weight,
             ln((1 - (c + 1) / (n_i + 2)) / (1 - (m_j - c + 1) / (n - n_i + 2))) AS neg
      FROM grid),
bias AS (SELECT i, max(n_i) AS n_i, max(n) AS n,
                CASE WHEN max(n_i) > 0 AND max(n_i) < max(n)
                     THEN ln(max(n_i) / (max(n) - max(n_i))) + sum(neg) END AS bias
         FROM w GROUP BY i)
