-- Customers with at least four purchase lines.
WITH p AS (__PURCHASES__)
SELECT customer_key, count(*) AS n_lines FROM p GROUP BY 1 HAVING count(*) >= 4
