-- Ten nearest other groups by cosine of the given vectors.
WITH gv AS (SELECT group_id, vector::DOUBLE[] AS vector FROM group_vectors),
s AS (SELECT a.group_id, b.group_id AS similar_group_id,
             list_dot_product(a.vector, b.vector) / (sqrt(list_dot_product(a.vector, a.vector)) * sqrt(list_dot_product(b.vector, b.vector))) AS cosine
      FROM gv a JOIN gv b ON a.group_id <> b.group_id),
r AS (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY round(cosine, 9) DESC, similar_group_id) AS rank FROM s)
SELECT group_id, rank::INTEGER AS rank, similar_group_id, cosine FROM r WHERE rank <= 10
