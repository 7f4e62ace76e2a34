-- Purchase lines per group and customer.
WITH p AS (__PURCHASES__)
SELECT group_id, customer_key, count(*) AS n_lines, 1 AS binary FROM p GROUP BY 1, 2
