-- Spend grid per customer active in the 28 days before the cutoff.
WITH p AS (__PURCHASES__), __VISIT_EXAMPLES__
SELECT customer_key, features FROM vx
