-- Log-odds z of every user of "users" for every target, from features "f" (customer_key, j).
zsum AS (SELECT f.customer_key, w.i, sum(w.weight) AS s FROM f JOIN w USING (j) GROUP BY 1, 2),
z AS (SELECT u.customer_key, b.i AS group_id, b.n_i, b.n, b.bias + COALESCE(zs.s, 0) AS z,
             CASE WHEN b.n_i = 0 THEN 0.0 WHEN b.n_i = b.n THEN 1.0 ELSE 1 / (1 + exp(-(b.bias + COALESCE(zs.s, 0)))) END AS prob,
             CASE WHEN b.n_i = b.n THEN 'Infinity'::DOUBLE WHEN b.n_i = 0 THEN '-Infinity'::DOUBLE
                  ELSE round(b.bias + COALESCE(zs.s, 0), 9) END AS sort_key
      FROM users u CROSS JOIN bias b LEFT JOIN zsum zs ON zs.customer_key = u.customer_key AND zs.i = b.i)
