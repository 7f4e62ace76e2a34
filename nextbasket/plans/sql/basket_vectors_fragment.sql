-- Basket vectors (bv) as weighted means of the group vectors (gv).
gv AS (SELECT group_id, vector::DOUBLE[] AS vector FROM group_vectors),
cells AS (SELECT nw.customer_key, pos, sum(nw.weight * gv.vector[pos]) / sum(nw.weight) AS x
          FROM nw JOIN gv USING (group_id), range(1, 33) r(pos) GROUP BY 1, 2),
bv AS (SELECT customer_key, list(x ORDER BY pos) AS vector FROM cells GROUP BY 1)
