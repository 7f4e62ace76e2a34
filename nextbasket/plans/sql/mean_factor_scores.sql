-- Scores (ms) of every customer for every vectored group, the customer's factor being the
-- plain mean of the vectors of the distinct groups they bought.
gv AS (SELECT group_id, vector::DOUBLE[] AS vector FROM group_vectors),
ug AS (SELECT DISTINCT customer_key, group_id FROM p),
cells AS (SELECT ug.customer_key, pos, avg(gv.vector[pos]) AS x
          FROM ug JOIN gv USING (group_id), range(1, 33) r(pos) GROUP BY 1, 2),
uf AS (SELECT customer_key, list(x ORDER BY pos) AS f FROM cells GROUP BY 1),
ms AS (SELECT uf.customer_key, gv.group_id, list_dot_product(uf.f, gv.vector) AS score FROM uf CROSS JOIN gv)
